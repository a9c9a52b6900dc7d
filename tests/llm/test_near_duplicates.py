"""Classes equal the connected components of all pairs compared by brute force."""

import random
from collections import Counter

import numpy as np

from coinweave.llm.bag_minhash import mix, signatures
from coinweave.llm.near_duplicates import keep_one_of_each, near_duplicate_classes


def test_signatures_estimate_the_weighted_similarity():
    rng, pairs = np.random.default_rng(0), []
    for k in range(30):
        e = mix(np.arange(1 + 1000 * k, 400 + 1000 * k, dtype=np.uint64))
        a = rng.integers(1, 7, len(e))
        b = np.where(rng.random(len(e)) < 0.3, rng.integers(1, 7, len(e)), a)
        r = signatures([(e, a), (e, b)])
        pairs.append(((r[0] == r[1]).mean(), np.minimum(a, b).sum() / np.maximum(a, b).sum()))
    found, true = np.mean(pairs, axis=0)
    assert abs(found - true) < 0.02


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def bag(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def test_classes_equal_brute_force(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(12):  # made up: a text, and copies with up to a fifth of the words changed
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.randrange(1, 12)):
            rate = rng.choice([0, 0.005, 0.01, 0.03, 0.05])
            texts.append(" ".join(f"x{rng.randrange(10**6)}" if rng.random() < rate else w for w in words))
    texts += ["again and again " * 50, "again and again " * 48, "too short", "Too  short", None, "", "\n"]
    docs = list(enumerate(texts, 1)) + [(None, texts[0]), (None, "nobody names this text at all"), (3, texts[2])]
    root = list(range(len(docs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    bags = [bag(t) for _, t in docs]
    for i in range(len(docs)):
        for j in range(i):
            if bags[i] == bags[j] or bags[i] and bags[j] and similarity(bags[i], bags[j]) >= 0.8:
                root[find(i)] = find(j)
    groups = {}
    for i, (doc, _) in enumerate(docs):
        groups.setdefault(find(i), []).append(doc)
    expected = sorted((str(d), str(min((x for x in g if x), default=None))) for g in groups.values() for d in g)
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, node string").repartition(3)
    got = near_duplicate_classes(df).collect()
    assert sorted((str(r.doc_id), str(r.class_id)) for r in got) == expected
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns and kept.count() == len(groups)
    assert near_duplicate_classes(df.limit(0)).count() == 0
