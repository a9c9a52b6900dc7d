"""Removes passages of benchmark items from training documents with a suffix automaton.

The automaton accepts every word sequence that occurs in some item. Document words are streamed
through it while it tracks the longest match that ends at each word. Once that length reaches the
window, the matched words are contaminated. An item shorter than the window counts as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from coinweave.llm.batches import append_columns, load, stored

WINDOW = 10
# Item words in one automaton, about 100 MB of memory; larger item sets are searched in turns.
BLOCK_WORDS = 200_000

# Words are runs of a-z, 0-9 and everything beyond ASCII; all other bytes separate them.
_WORD_BYTES = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c >= 0x80 else 0x20 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of several items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = []
        for item, words in items:
            if words:
                coded.append((item, [self.ids.setdefault(w, len(self.ids) + 1) for w in words]))
        for _, word_ids in coded:
            last = 0
            for w in word_ids:
                last = self._extend(last, w)
        self.least = min([window, *(len(w) for _, w in coded)])
        pairs = {(a << 32) | b for _, w in coded for a, b in zip(w, w[1:])}
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self._mark(coded)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, w: int, target: int) -> int:
        """The state for the longest suffix of ``state`` followed by ``w``, cut out of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state != -1 and self.next[state].get(w) == target:
            self.next[state][w] = part
            state = self.link[state]
        return part

    def _extend(self, last: int, w: int) -> int:
        known = self.next[last].get(w)
        if known is not None:
            return self._split(last, w, known)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state != -1 and w not in self.next[state]:
            self.next[state][w] = new
            state = self.link[state]
        if state != -1:
            self.link[new] = self._split(state, w, self.next[state][w])
        return new

    def _mark(self, coded: list[tuple[str, list[int]]]) -> None:
        """Notes at which states a window ends, and of which items."""
        self.items: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for item, word_ids in coded:
            state = 0
            for n, w in enumerate(word_ids, 1):
                state = self.next[state][w]
                if n >= self.window:
                    self.items.setdefault(self._holder(state, self.window), set()).add(item)
            if len(word_ids) < self.window:
                self.short.setdefault(self._holder(state, len(word_ids)), []).append((len(word_ids), item))

    def _holder(self, state: int, n: int) -> int:
        """The state of the last ``n`` words matched at ``state``."""
        while self.length[self.link[state]] >= n:
            state = self.link[state]
        return state

    def _runs(self, ids: np.ndarray) -> Iterable[tuple[int, int]]:
        """Stretches outside of which no window can lie: each pair of neighbours occurs in an item."""
        if not len(ids):
            return []
        known = ids > 0
        joined = np.zeros(len(ids) + 1, dtype=bool)
        if len(self.pairs) and len(ids) > 1:
            at = np.flatnonzero(known[1:] & known[:-1])
            codes = (ids[at].astype(np.int64) << 32) | ids[at + 1]
            place = np.minimum(np.searchsorted(self.pairs, codes), len(self.pairs) - 1)
            joined[at[self.pairs[place] == codes] + 1] = True
        starts = np.flatnonzero(known & ~joined[:-1])
        ends = np.flatnonzero(known & ~joined[1:]) + 1
        long = ends - starts >= self.least
        return zip(starts[long].tolist(), ends[long].tolist())

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Contaminated stretches [start, end) of word positions, apart and in order, and the items."""
        ids = np.fromiter(map(self.ids.get, words, repeat(0)), dtype=np.int64, count=len(words))
        spans: list[tuple[int, int]] = []
        found: set[str] = set()
        for first, end in self._runs(ids):
            state, length = 0, 0
            for at, w in enumerate(ids[first:end].tolist(), first + 1):
                while state and w not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if w in self.next[state]:
                    state, length = self.next[state][w], length + 1
                covered = length if length >= self.window else 0
                if covered:
                    found |= self.items[self._holder(state, self.window)]
                if self.short:
                    above = state
                    while above > 0:
                        for n, item in self.short.get(above, ()):
                            if n <= length:
                                covered = max(covered, n)
                                found.add(item)
                        above = self.link[above]
                if covered:
                    start = at - covered
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
        return spans, found


def without_words(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    """``text`` without the words of ``spans`` and what stands between them."""
    if not spans:
        return text
    raw = text.encode()
    places = [m.span() for m in _WORD.finditer(raw)]
    kept, at = [], 0
    for start, end in spans:
        kept.append(raw[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _merged(old: list, new: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted([*((s["start"], s["end"]) for s in old), *new]):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_FOUND = StructType([StructField("n_words", LongType()), StructField("hit_spans", _SPANS),
                     StructField("hit_items", ArrayType(StringType()))])


def find_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS, cut: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (word positions) and ``hit_items`` (ids as strings).

    Items are dealt into blocks of about ``block_words`` words. Each block's automaton is sent to all
    tasks, so its size is bounded whatever the number of items; documents are never shuffled. Null
    texts have no words; items without words match nothing; those without id give spans only; repeated items count once; an empty
    item table hits nothing. Columns of ``docs`` with the names of the results are replaced.
    With ``cut``, the hit words are also cut out of the text, in the same pass over it: a second function
    in a task would take a Python process of its own, and idle ones keep their memory.
    """
    size = F.length(item_text)
    known = items.select(F.col(item_id).cast("string").alias("_item"), F.col(item_text).alias("_text"), size.alias("_size")).dropna(subset=["_text"])
    total = known.agg(F.sum("_size")).first()[0] or 0
    blocks = max(1, -(-total // (2 * block_words)))  # a word and what follows it take two characters at least
    out = docs
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("_item", "_text"), F.lit(blocks)) == block).select("_item", "_text").distinct().collect()
        sent = docs.sparkSession.sparkContext.broadcast(ItemAutomaton([(r[0], words_of(r[1])) for r in rows], window))

        cut_now = cut and block + 1 == blocks

        def compute(sent=sent, first=block == 0, cut_now=cut_now):
            automaton = sent.value

            def function(texts, *before):
                counts, spans, found, rest = [], [], [], []
                for i, text in enumerate(texts):
                    words = words_of(text)
                    at, hit = automaton.search(words)
                    if not first:
                        at, hit = _merged(before[0][i], at), hit | set(before[1][i])
                    counts.append(len(words))
                    spans.append([{"start": a, "end": b} for a, b in at])
                    found.append(sorted(hit - {None}))
                    if cut_now:
                        rest.append(without_words(text, at))
                return [counts, spans, found, rest] if cut_now else [counts, spans, found]

            return function

        inputs = [text_col] if block == 0 else [text_col, "hit_spans", "hit_items"]
        new = StructType([*_FOUND, StructField(text_col, StringType())]) if cut_now else _FOUND
        out = append_columns(out, inputs, new, compute)
        if block + 1 < blocks:
            out = stored(out, "hits")  # so that one automaton is in memory at a time
    return out


def remove_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", max_coverage: float = 0.5,
                         **options) -> DataFrame:
    """``docs`` without benchmark passages: hit words are cut out of the text.

    Documents of which more than ``max_coverage`` of the words are hit are removed whole.
    Columns are those of ``docs``; texts without hits, null texts included, stay as they are.
    """
    found = find_contamination(docs, items, text_col, cut=True, **options)
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.where(hit <= F.lit(max_coverage) * F.col("n_words")).select(*docs.columns)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which words of each document lie in passages of ``benchmark``, and of which items."""
    found = find_contamination(load(spark, root, "documents", "doc_id", "text"), load(spark, root, "benchmark", "item_id", "text"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
                        (F.size("hit_spans") > 0).alias("contaminated"))
