"""Rankings equal those of scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from coinweave.llm import ranked_search
from coinweave.llm.ball_tree import BallTree, Best
from coinweave.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in WORD.findall(text or "")]


def plain(docs, queries, top):
    counted = [(i, Counter(words(t))) for i, t in docs if words(t)]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    df = Counter(w for _, c in counted for w in c)
    out = []
    for q, text in queries:
        scores = []
        for i, c in counted:
            damping = 75 + 25 * c.total() * n_docs // n_words
            scores.append((sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * damping))
                               for w in words(text)), i))
        best = sorted((s for s in scores if s[0] > 0), key=lambda s: (-s[0], 2**63 if s[1] is None else s[1]))[:top]
        out += [(q, rank, i, score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("sent_words", [400_000, 60])
def test_equals_scoring_everything(spark, monkeypatch, sent_words):
    rng = random.Random(11)
    vocabulary = ["The", "É9", "a_b", "don't", "x", *(f"w{i}" for i in range(150))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    docs = [(i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(1, 80)))) for i in range(500)]
    docs += [(i + 500, docs[7][1]) for i in range(30)] + [(None, docs[7][1]), (900, None), (901, ""), (902, "w3 " * 200_000)]
    queries = [(f"q{i}", " ".join(rng.choices(vocabulary, k=12))) for i in range(15)] + [("copy", docs[7][1]), ("none", "absent"), ("null", None), (None, "w9 w9")]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int").repartition(6)
    asked = spark.createDataFrame(queries, "item string, text string")
    got = rank_documents(df, asked, "item", top=10, sent_words=sent_words).collect()
    assert sorted([tuple(r) for r in got], key=str) == plain(docs, queries, 10)
    assert rank_documents(df.limit(0), asked, "item").count() == 0 == rank_documents(df, asked.limit(0), "item").count()


def test_tree_prunes_and_stays_exact():
    rng = np.random.default_rng(2)
    topics = rng.integers(0, 60, 3000)
    values = np.zeros((3000, 300), np.float32)
    for row, topic in enumerate(topics):
        values[row, topic * 5 + rng.integers(0, 5, 4)] = rng.integers(1, 900_000, 4)
    weights = rng.integers(0, 9000, 300)
    queries = np.zeros((300, 40), np.float32)
    for q in range(40):
        queries[q * 5 : q * 5 + 5, q] = rng.integers(1, 4, 5)
    ids = rng.permutation(3000)
    best = [Best(7) for _ in range(40)]
    tree = BallTree(values, weights, ids)
    scored = tree.search(queries, best)
    exact = values.astype(np.int64) @ (weights[:, None] * queries.astype(np.int64))
    for q, found in enumerate(best):
        order = [i for i in np.lexsort((ids, -exact[:, q])) if exact[i, q] > 0][:7]
        assert found.ids.tolist() == ids[order].tolist() and found.scores.tolist() == exact[order, q].tolist()
    assert scored < 0.2 * 40 * sum(r is not None for r in tree.rows)


def test_groups_share_a_pass(spark, monkeypatch):
    docs = [(i, f"a{i % 9} b{i % 5} c") for i in range(60)]
    queries = [(i, f"a{i} b{i % 5}") for i in range(9)]
    monkeypatch.setattr(ranked_search, "GROUP_WORDS", 4)
    got = rank_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "q int, text string"), "q", top=3)
    assert sorted([tuple(r) for r in got.collect()], key=str) == plain(docs, queries, 3)
