"""Selection equals sorting, and drawn documents equal those of a plain computation."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from coinweave.llm.importance_sampling import resample
from coinweave.llm.selection import cutoff, with_rank

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.mark.parametrize("values", [1, 7, 10**6])
def test_cutoff_equals_sorting(spark, values):
    rng = random.Random(values)
    keys = [(rng.randrange(values), rng.randrange(-5, values)) for _ in range(3000)] + [(-(2**62), 3), (2**62, -4)]
    df = spark.createDataFrame(keys, "score long, tie long").repartition(7).cache()
    ranked = sorted(keys, reverse=True)
    for k in (1, 2, 299, 1500, 3001, 3002):
        assert cutoff(df, k) == ranked[k - 1]
    assert cutoff(df, 0) is None and cutoff(df, 3003) is None
    got = with_rank(df, [F.desc("score"), F.desc("tie")]).collect()
    assert [(r.score, r.tie) for r in sorted(got, key=lambda r: r["rank"])] == ranked
    assert sorted(r["rank"] for r in got) == list(range(1, 3003))


def plain(docs, target, longest, percent, seed, min_words):
    def features(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    all_s, all_t = sum(s.values()), sum(t.values())
    rows = []
    for i, text in docs:
        n, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in found]
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        rows.append((i, n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {(i, n, w, score, rank.get(i)) for i, _, n, w, score in rows}


@pytest.mark.parametrize("longest", [1, 2])
def test_equals_a_plain_computation(spark, longest):
    rng = random.Random(3)
    words = ["the", "The", "É", "x1", "a_b", "can't", "😀", *(f"w{i}" for i in range(40))]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in range(300)] + [(300, None), (301, "")]
    target = [" ".join(rng.choices(words[:12], k=30)) for _ in range(20)] + [None]
    df = spark.createDataFrame([(*d, "old", 5) for d in docs], "doc_id long, text string, RANK string, other int").repartition(5)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"), 25, 7, longest=longest)
    assert got.columns == ["doc_id", "other", "n_features", "weight", "score", "rank"]
    assert {(r.doc_id, r.n_features, r.weight, r.score, r["rank"]) for r in got.collect()} == plain(docs, target, longest, 25, 7, 20)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(4, "w " * 30)] * 10 + [(None, "w " * 30)] * 10, "doc_id long, text string")
    target = df.select("text")
    got = resample(df, target, 50, 1).collect()
    assert len(got) == 20 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11))
    assert resample(df.limit(0), target, 50, 1).count() == 0
    assert {r["rank"] for r in resample(df, target.limit(0), 1, 1).collect()} == {None}
