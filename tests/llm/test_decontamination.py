"""The automaton finds what a search for every window finds."""

import random

import pytest

from coinweave.llm.decontamination import ItemAutomaton, find_contamination, remove_contamination, words_of


def brute_force(words, items, window):
    hit, found = set(), set()
    for name, item in items:
        size = min(window, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(name)
    return hit, found


@pytest.mark.parametrize("seed", range(40))
def test_automaton_equals_brute_force(seed):
    rng = random.Random(seed)
    letters = [b"a", b"b", b"c", b"d"][: rng.choice([1, 2, 3, 4])]
    window = rng.choice([2, 3, 5])
    items = [(f"i{k}", rng.choices(letters, k=rng.choice([0, 1, 2, 4, 7, 12]))) for k in range(rng.randrange(1, 6))]
    automaton = ItemAutomaton(items, window)
    for _ in range(20):
        words = rng.choices([*letters, b"x"], k=rng.randrange(40))
        spans, found = automaton.search(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == brute_force(words, items, window)
        assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


ITEM = "one two three four five six seven eight nine ten eleven"


def test_rows_of_every_kind(spark):
    # Made up: a passage in other case and punctuation, a cut one, repeats, nulls and a clashing column.
    docs = [(1, f"Start. {ITEM.upper().replace(' ', ', ')}! The end of it, and a few words more to keep this text."), (2, ITEM[:-12]), (3, None),
            (4, ""), (5, f"{ITEM} {ITEM}"), (5, f"{ITEM} {ITEM}"), (None, "tiny item"), (6, "é" * 100_000)]
    df = spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "Tiny... ITEM"), (12, None), (None, "start"), (13, "--")], "item_id long, text string")
    for block_words in (200_000, 5):
        got = find_contamination(df, items, block_words=block_words).collect()
        by = {r.doc_id: ([(s.start, s.end) for s in r.hit_spans], r.hit_items) for r in got}
        assert by == {1: ([(0, 12)], ["10"]), 2: ([], []), 3: ([], []), 4: ([], []), 5: ([(0, 22)], ["10"]), None: ([(0, 2)], ["11"]), 6: ([], [])}
        assert len(got) == len(docs) and {r.n_words for r in got if r.doc_id == 5} == {22}
    kept = {r.doc_id: r.text for r in remove_contamination(df, items).collect()}
    assert kept == {1: "! The end of it, and a few words more to keep this text.", 2: docs[1][1], 3: None, 4: "", 6: docs[-1][1]}
    assert remove_contamination(df, items).columns == df.columns
    assert find_contamination(df.limit(0), items).count() == 0
    assert all(not r.hit_spans for r in find_contamination(df, items.limit(0)).collect())


def test_words():
    assert words_of("It's É9-x_Ω") == ["it".encode(), b"s", "É9".encode(), b"x", "Ω".encode()]


def test_items_without_id_are_cut_too(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(f"before {passage} after " + "more " * 20,)], "text string")
    items = spark.createDataFrame([(None, passage), ("a", "w0 w1"), ("b", None)], "item_id string, text string")
    for block_words in (200_000, 5):
        got = find_contamination(docs, items, block_words=block_words).first()
        assert [tuple(s) for s in got.hit_spans] == [(1, 13)] and got.hit_items == ["a"]
    assert "w5" not in remove_contamination(docs, items).first().text


def test_texts_are_searched_and_cut_in_one_pass(spark, capsys):
    docs = spark.createDataFrame([(1, f"before {ITEM} after " + "more " * 20), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(10, ITEM), (11, "before")], "item_id long, text string")
    remove_contamination(docs, items).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    for block_words in (200_000, 5):
        cut = {r.doc_id: r.text for r in remove_contamination(docs, items, block_words=block_words).collect()}
        assert cut == {1: " after " + "more " * 20, 2: None}
