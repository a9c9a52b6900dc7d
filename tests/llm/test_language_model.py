"""Counts of all blocks meet, and the scores are those of the model written out plainly."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinweave.llm import language_model
from coinweave.llm.language_model import BUCKETS, frequency_bucket, learn_weights, score_texts


@pytest.fixture(scope="module")
def scored(spark):
    rng = random.Random(4)
    nouns, verbs = [f"n{i}" for i in range(30)], [f"v{i}é" for i in range(9)]
    texts = [" ".join(f"The {rng.choice(nouns)}\t{rng.choice(verbs)}" for _ in range(rng.randrange(1, 30))) for _ in range(400)]
    texts += [None, "", " \n", "unseen words only", "x\xa0y"]
    docs = [(i, t, i % 5 == 0, "clash") for i, t in enumerate(texts)]
    df = spark.createDataFrame(docs, "doc_id long, text string, held_out boolean, score string").repartition(5)
    got = score_texts(df, F.col("held_out"), F.col("doc_id") % 5 == 1, block_tokens=700)
    return docs, {r.doc_id: r for r in got.collect()}


def tokens_of(text):
    return [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]


def test_counts_and_base_score(scored):
    docs, got = scored
    counts = Counter(w for _, t, out, _ in docs if not out for w in tokens_of(t))
    total, size = sum(counts.values()), len(counts)
    assert len(got) == len(docs)
    for i, text, out, _ in docs:
        r, tokens = got[i], tokens_of(text)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (out, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + size + 1)) for w in tokens))


def test_model_predicts_held_out_texts_better_than_single_words(scored):
    docs, got = scored
    held = [got[i] for i, _, out, _ in docs[:400] if out]
    assert sum(r.score for r in held) > 0.7 * sum(r.base_score for r in held)
    assert all(r.score < 0 for r in got.values())


def test_weights_reach_the_likeliest_mixture():
    rng = np.random.default_rng(1)
    pair, word = rng.random(500), rng.random(500) / 5
    bucket, n = np.repeat([1, 2], 250), rng.integers(1, 9, 500)
    weights = learn_weights(bucket, pair, word, 0.01, n, rounds=3000)
    assert weights.shape == (BUCKETS, 3) and np.allclose(weights.sum(axis=1), 1)
    for b in (1, 2):
        at = bucket == b
        value = lambda w: (n[at] * np.log(w[0] * pair[at] + w[1] * word[at] + w[2] * 0.01)).sum()
        grid = [(x / 50, y / 50, 1 - (x + y) / 50) for x in range(51) for y in range(51 - x)]
        assert value(weights[b]) >= max(value((x, y, max(z, 1e-12))) for x, y, z in grid) - 1e-2


def test_buckets():
    assert frequency_bucket(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [0, 1, 2, 2, 3, BUCKETS - 1]


def test_empty_and_untrained(spark):
    df = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(df.limit(0), F.lit(False), F.lit(False)).count() == 0
    row = score_texts(df, F.lit(True), F.lit(False)).first()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0.0) and row.score == pytest.approx(0, abs=1e-9)


def test_sums_beyond_32_bits():
    keys = np.array([3, 9], dtype=np.uint64)
    sums, answers = language_model._summed([keys, keys], [np.array([3_000_000_000, 1, 5, 0])] * 2)
    assert sums.tolist() == [[6_000_000_000, 2], [10, 0]]
    assert language_model._unpack(language_model._pack(answers[0].ravel())).tolist() == [6_000_000_000, 2, 10, 0]
    small = language_model._pack(np.array([7], dtype=np.uint32))
    assert small[7] == 4 and language_model._unpack(small).tolist() == [7]


def test_a_block_takes_little_memory_beside_its_tokens():
    rng, pack = np.random.default_rng(2), language_model._pack
    hashes, tokens = np.sort(rng.integers(0, 2**64, 5_000, dtype=np.uint64)), rng.integers(0, 5_000, 2_000_000, dtype=np.uint32)
    keys, counts = np.unique(language_model._pair_keys(tokens, hashes), return_counts=True)
    asked = np.stack([counts, counts // 2]).astype(np.uint32)
    rows = [(7, -1, [1], pack(hashes), pack(tokens), pack(np.array([len(tokens)], dtype=np.uint32)), pack(np.zeros(1, dtype=np.uint8)), None),
            (7, 0, None, pack(np.ones(10_000, dtype=np.uint32)), pack(asked.ravel()), None, None, None)]
    group = pa.Table.from_batches([language_model._table(rows, language_model._schema(pa.int64()))])
    tracemalloc.start()
    try:
        answer = language_model._resolve(group)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    pairs = language_model._unpack(answer["e"][0].as_py()).reshape(2, -1)
    places = np.searchsorted(keys, language_model._pair_keys(tokens, hashes))
    assert (pairs == asked[:, places]).all()
    assert peak < 60 * len(tokens), peak / len(tokens)
