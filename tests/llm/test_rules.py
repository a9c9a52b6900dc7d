"""Quality rules, licence scan and URL filter against plain versions of themselves."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coinweave.llm.license_scan import scan_licenses
from coinweave.llm.license_templates import SECTIONS, TEXTS, all_templates
from coinweave.llm.quality_rules import RULES, allowed_rejections, judge, keep_good, text_measures
from coinweave.llm.url_filter import ending_counts, judge_urls


def measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = list(zip(w, w[1:], w[2:]))
    often = Counter(grams)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}))


def test_measures(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a a a a", "x\xa0y\x0bz é|𝒳", "l\nl\n\nl \n l", "ab c ab c ab"]
    texts += ["".join(rng.choices(["a", "b", "c#", " ", " ", "\n"], k=rng.randrange(90))) for _ in range(150)] + ["one two three " * 30_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("n_words", F.lit("clash"))
    for r in text_measures(df).collect():
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == measures(texts[r.doc_id])
        assert all(0 <= r[rule] <= 1 for rule in RULES)


@pytest.mark.parametrize("n, rate, error", [(10, 0.1, 0.05), (500, 0.02, 0.01), (3000, 0.005, 0.003), (40, 0.3, 0.2)])
def test_binomial_bound(spark, n, rate, error):
    tail, most = 0.0, -1
    for k in range(n + 1):
        tail += math.comb(n, k) * rate**k * (1 - rate) ** (n - k)
        if tail > error:
            break
        most = k
    assert spark.range(1).select(allowed_rejections(F.lit(n), rate, F.lit(error))).first()[0] == most


def test_cutoffs_reject_bad_texts_and_spare_good_ones(spark):
    rng = random.Random(9)
    plain = lambda: " ".join(f"word{rng.randrange(10**6)}" for _ in range(60))
    rows = [(i, plain() if i % 5 else plain().replace(" ", " ### "), "xx", int(i % 5 > 0)) for i in range(4000)]
    df = spark.createDataFrame(rows + [(None, plain(), None, None), (-1, None, "xx", None)], "doc_id long, text string, lang string, quality int")
    got = judge(df.drop("quality"), df.select("doc_id", "quality")).join(df.select("doc_id", "quality"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("k"))
    share = {r.quality: r.k for r in got.collect()}
    assert share[1] == 1 and share[0] == 0 and share[None] == 0
    kept = keep_good(df.drop("quality"), df.select("doc_id", "quality"))
    assert kept.count() == 3201 and kept.columns == ["doc_id", "text", "lang"]
    assert judge(df.limit(0), df.select("doc_id", "quality")).count() == 0


def test_licences(spark):
    mit = TEXTS["MIT"]
    docs = [(1, "Some words before.\nReleased under the MIT License.\nmore"), (2, mit.replace("\n", " ").lower()), (3, mit), (4, None), (5, ""),
            (6, "This is released under the moon"), (None, "intro\n" + mit.replace("\n", " ") + "\n" + " ".join(f"word{i}" for i in range(900))), (7, "MIT")]
    got = scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, line int"), all_templates()).collect()
    assert {(r.doc_id, r.line, r.license) for r in got} == {(1, 1, "MIT"), (2, 0, "MIT"), (3, -1, "MIT"), (None, 1, "MIT")}
    assert all(0.8 <= r.score <= 1 for r in got)


def test_licences_inside_longer_texts(spark):
    rng = random.Random(5)
    other = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    gpl = TEXTS["GPL-3.0"].replace("\n", " ").replace("This program is distributed", "\n\nThis program is distributed")
    docs = [(1, f"{other(90)}\n{other(90)}\n{TEXTS['MIT']}\n{other(200)}", {(2, "MIT")}),
            (2, f"{other(300)}\n{gpl}\n{other(300)}", {(1, "GPL-3.0")}),
            (3, f"{other(40)} Released under the MIT License. {other(40)} This work is licensed under GPL v3. {other(9)}", {(0, "MIT"), (0, "GPL-3.0")}),
            (4, f"{other(40)} This software is released under the moon. {other(40)}", set()),
            (None, f"{other(500)}\n{TEXTS['ISC']}\n{other(500)}\n{TEXTS['ISC']}", {(1, "ISC"), (2 + TEXTS["ISC"].count("\n") + 1, "ISC")}),
            (None, other(700), set())]
    df = spark.createDataFrame([d[:2] for d in docs], "doc_id long, text string")
    got = scan_licenses(df.union(df), all_templates()).collect()
    assert sorted((r.doc_id or 0, r.line, r.license) for r in got) == sorted((i or 0, *x) for i, _, found in docs for x in found)
    assert all(0.9 <= r.score <= 1 for r in got)


def test_full_texts_of_long_licences(spark):
    # Made up but for one section of each licence, wrapped as in the published text.
    rng = random.Random(6)
    other = lambda: "\n".join(f"{rng.randrange(99)}. word{rng.randrange(10**6)} of the license" for _ in range(400))
    docs = [(key, f"{other()}\n\n{textwrap.fill(text, 70)}\n\n{other()}") for key, text in SECTIONS.items()]
    got = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"), all_templates()).collect()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0"} <= set(SECTIONS)
    assert sorted((r.doc_id, r.license) for r in got) == sorted((key, key) for key in SECTIONS)


def test_urls(spark):
    rows = [("http://Example.COM/en/x", "example.com", "/en/x", "example.com/en/", "block"), ("https://a.www.example.com/en/?q", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
            ("x://badexample.com", "badexample.com", "", None, None), ("//no", "", "", None, "allow"), (None, "", "", None, "allow"), ("h://a.net/fr/1#t", "a.net", "/fr/1", "net/fr/", "block"),
            ("h://a.org?u=b://c/d", "a.org", "", None, "allow"), ("h://b.com/de", "b.com", "/de", "com/", "allow")]
    got = judge_urls(spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "page_id int, url string, host string")).collect()
    for r in got:
        _, host, path, rule, verdict = rows[r.page_id]
        assert (r.host, r.path) == (host, path)
        if verdict:
            assert (r.rule, r.verdict) == (rule, verdict)


def test_trees_learn_from_ruled_urls(spark):
    # Made up: the rules block long hosts full of digits; another suffix has no rule.
    rng = random.Random(3)
    hosts = [("".join(rng.choices("0123456789-", k=25)) + ".bad", True) if i % 2 else ("".join(rng.choices("aeiou", k=6)) + ".good", False) for i in range(300)]
    rows = [(f"http://{h}.{'com' if i < 240 else 'org'}/", bad) for i, (h, bad) in enumerate(hosts)]
    df = spark.createDataFrame(rows, "url string, bad boolean")
    got = judge_urls(df, rules=(("block", "bad.com/"), ("allow", "good.com/"))).where("rule is null").collect()
    assert len(got) == 60 and all((r.verdict == "block") == r.bad for r in got)


def test_rare_host_endings_are_counted(spark):
    # Made up: one host among 50,000 labelled URLs of another.
    host = F.when(F.col("id") == 7, "www.rare.com").otherwise("www.common.com")
    labelled = spark.range(50_001).select(host.alias("_host"), F.when(F.col("id") == 7, "block").otherwise("allow").alias("_verdict"))
    assert {tuple(r) for r in ending_counts(labelled, 2).collect()} == {("rare.com", 1, 1), ("common.com", 0, 50_000)}
