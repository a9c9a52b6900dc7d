"""Packing loses no token, keeps its limits and needs no padding."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from coinweave.llm.token_matrix import CapacityTree, best_fit_decreasing, token_matrix
from coinweave.llm.tokens import END_ID, WordEncoder, vocabulary_path
from coinweave.llm.vector_packing import Limits, pack_block, pack_texts, packed_documents

# Made up: odd white space, special strings, accents, combining marks and a word of unusual length.
TEXTS = ["Hello world", "", None, "tabs\tand\r\nlines   here", "<|endoftext|>x y", "I'm Ünï café ́x 漢字カナ",
         "z" * 5000, "word " * 9000, "Hello world", " lead", "\n\n", "ΑΣ ΑΣ. İstanbul \x1c a b"]


@pytest.fixture(scope="module")
def direct():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [END_ID] for t in TEXTS]


def test_remembered_words_give_the_ids_of_the_whole_text(direct):
    encoder = WordEncoder(vocabulary_path())
    for text, ids in zip(TEXTS, direct):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids[:-1]


def test_pack_texts_round_trip(spark, direct):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string")
    got = pack_texts(df, "doc_id", "text", vocabulary_path()).toPandas()
    for i, ids in enumerate(direct):
        own = got[got.doc_id == i].sort_values("start")
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes()
        assert (own.start.tolist(), own.example_tokens.iloc[0]) == ([0, *own.length.cumsum()[:-1]], len(ids))
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *s.length.cumsum()[:-1]]
        assert s.length.sum() <= 2048 and s.length.sum().bit_count() == 1
    digest = packed_documents(df, vocabulary_path()).where("doc_id = 0").first()
    assert digest.ids_crc32 == zlib.crc32(np.array(direct[0], "<u4").tobytes())
    assert pack_texts(df.limit(0), "doc_id", "text", vocabulary_path()).count() == 0


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40), Limits(100, 2, 7), Limits(32, 1, 32)])
def test_vector_limits_hold(limits):
    rng = random.Random(3)
    lengths = [rng.choice([1, 2, 5, 30, 64, 300]) for _ in range(300)]
    loss_from = [rng.randrange(n + 1) for n in lengths]
    seen = [np.zeros(n, int) for n in lengths]
    for pieces in pack_block(lengths, loss_from, limits):
        assert len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.tokens
        assert sum(max(0, s + n - max(s, loss_from[d])) for d, s, n in pieces) <= limits.loss_tokens
        for d, s, n in pieces:
            assert n > 0
            seen[d][s : s + n] += 1
    assert all((x == 1).all() for x in seen)


def test_capacity_tree_finds_the_tightest_row():
    rng, tree, held = random.Random(5), CapacityTree(50), []
    for row in range(2000):
        if rng.random() < 0.6:
            c = rng.randrange(1, 51)
            tree.put(row, c)
            held.append(c)
        else:
            need = rng.randrange(1, 51)
            best = min((c for c in held if c >= need), default=None)
            found = tree.take(need)
            assert (found and found[1]) == best
            if found:
                held.remove(best)


def test_best_fit_decreasing_by_hand():
    assert best_fit_decreasing([7, 3, 25, 5], 10) == [[(2, 0, 10)], [(2, 10, 10)], [(0, 0, 7), (1, 0, 3)], [(2, 20, 5), (3, 0, 5)]]


def test_matrix_round_trip(spark, direct):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    found = {}
    for row in token_matrix(df, "doc_id", "text", vocabulary_path(), width=256).collect():
        ids, positions = np.frombuffer(row.input_ids, "<u2"), np.frombuffer(row.positions, "<u2")
        assert len(ids) == len(positions) == 256 and row.cu_seqlens[-1] == row.n_tokens and not ids[row.n_tokens :].any()
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    assert [sum((x for _, x in sorted(found[i].items())), []) for i in range(len(TEXTS))] == direct
    assert token_matrix(df.limit(0), "doc_id", "text", vocabulary_path()).count() == 0
