"""Spans equal those of a plain search; ownership separates copied examples from live keys.

All credentials here are made up for the test.
"""

import random
import re

from pyspark.sql import functions as F

from coinweave.llm.secret_scan import find_secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")


def plain(text):
    spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def secrets(spark, rows, **kw):
    df = spark.createDataFrame([(i, t, r, o, 1) for i, (t, r, o) in enumerate(rows)], "id int, text string, repo string, owner string, secrets int")
    got = {r.id: r.secrets for r in find_secrets(df, "repo", "owner", **kw).collect()}
    assert len(got) == len(rows)
    return [got[i] for i in range(len(rows))]


def test_certain_spans_equal_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["token", "SECRET", "api_key", "apiKey", "passwd", "=", ": ", " ", '"', "'", "é", "😀", "abc", "x" * 7, "deadbeef" * 3, "DEADBEEF",
             "AKIA", "AKIA" + "Q7" * 8, "\n", "secret=token:abcdefgh", ".", "0f" * 5]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)] + ["token=abcdef " * 3000, "a1" * 100_000, "eyJ" * 30_000]
    got = secrets(spark, [(t, "r", "o") for t in texts])
    for text, spans in zip(texts, got):
        assert [(s.kind, s.start, s.end) for s in spans if s.kind in ("assign", "access", "hex")] == plain(text), text[:200]


def test_ownership_separates_examples_from_live_keys(spark):
    example, live, mine = "Zx81Qw72Er63Ty54Ui45Op", "Mn19Bv28Cx37Za46Lk55Jh", "ghp_" + "a1B2" * 9
    rows = [(f"see {example}", f"r{i}", f"o{i}") for i in range(5)]
    rows += [(f"use {live} here", f"mine{i}", "me") for i in range(4)] + [(f"{mine} token={live}", "mine0", "me"), (None, None, None), ("", "r", None)]
    got = secrets(spark, rows)
    assert got[:5] == [[]] * 5
    assert [(s.kind, s.start, s.end, s.repositories, s.owners, s.live) for s in got[5]] == [("opaque", 4, 26, 4, 1, True)]
    # The opaque run inside an issued token or an assignment is not reported again.
    assert [(s.kind, s.start) for s in got[9]] == [("issued", 0), ("assign", 41)]
    assert got[10:] == [[], []]
    assert [s.kind for s in secrets(spark, rows[:5], max_owners=5)[0]] == ["opaque"]


def test_names_and_numbers_are_no_keys(spark):
    assert secrets(spark, [("internationalisation " * 3 + "12345678901234567890123 x2internationalisationx2", "r", "o")]) == [[]]


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "password: hunter22", "r")] * 3, "doc_id long, text string, owner string")
    got = find_secrets(df, "doc_id", "owner").collect()
    assert len(got) == 3 and all(len(r.secrets) == 1 and r.secrets[0].repositories == 1 for r in got)
    assert find_secrets(df.where(F.lit(False)), "doc_id", "owner").count() == 0
