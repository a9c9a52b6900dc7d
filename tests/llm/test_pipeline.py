"""All stages of the corpus pipeline over a small table with odd rows."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_over_odd_rows(spark, tmp_path):
    # Made-up prose in two invented languages, with copies, nulls, empty texts and a benchmark passage.
    rng = random.Random(4)
    words = {"aa": ["the", "of", "then", "there", "with", "thing", "other"], "bb": ["zwei", "und", "nicht", "ein", "zahl", "wort", "kurz"]}

    def prose(lang, n):
        return " ".join(rng.choice(words[lang]) + rng.choice(["", "s", "er", "ing", "en"]) + rng.choice("abcdefgh") for _ in range(n)) + "."

    passage = prose("aa", 30)
    rows = [(i, prose(lang, 120), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 40)]
    rows += [(100 + i, rows[0][1], "aa", "s0") for i in range(5)] + [(200, None, "aa", "s0"), (201, "", None, None), (202, "12 34 !!", "aa", "s1")]
    rows += [(300, f"{prose('aa', 60)} {passage} {prose('aa', 60)}", None, "s1"), (301, "word " * 5000, "aa", "s2")]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(0, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns, name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert set(texts) == {*range(80), 300}
    assert all(w not in texts[300] for w in [passage]) and len(texts[300]) > 200
    assert kept.where(F.length("text") != F.col("n_chars")).count() == 0
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == set(texts)
