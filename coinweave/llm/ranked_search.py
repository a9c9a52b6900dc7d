"""Ranks all documents for each text of a query set by the words that they share.

Word frequencies count with diminishing returns and relative to the document's length, rare words count
more. Scores are integers, so ranks do not depend on the machine or the order of sums. Each task searches
its documents with ball trees; only its best documents for each query are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from coinweave.llm.ball_tree import BallTree, Best
from coinweave.llm.batches import load
from coinweave.llm.decontamination import words_of

TOP = 20
LENGTH_PERCENT = 25  # share of a document's length in the damping of its frequencies
SENT_WORDS = 400_000  # query words that are sent to the tasks in one pass over the documents
GROUP_WORDS = 20_000  # query words that share one tree
TREE_CELLS = 6_000_000  # vectors times coordinates of one tree, 50 MB
SLICES = 64
NO_ID = 2**63 - 1


@dataclass
class Group:
    """Queries that are searched together: their words' numbers and weights, and counts by word and query."""

    queries: list[int]
    words: np.ndarray
    weights: np.ndarray
    counts: np.ndarray


def _numbered(texts: list[str]) -> tuple[dict[bytes, int], list[Counter]]:
    counts = [Counter(words_of(text)) for text in texts]
    return {word: i for i, word in enumerate(sorted({w for c in counts for w in c}))}, counts


def _groups(known: dict[bytes, int], counts: list[Counter], weights: np.ndarray) -> list[Group]:
    parts: list[list[int]] = []
    size = GROUP_WORDS
    for query, count in enumerate(counts):
        if size + len(count) > GROUP_WORDS:
            parts.append([])
            size = 0
        parts[-1].append(query)
        size += len(count)
    groups = []
    for queries in parts:
        words = np.array(sorted({known[w] for q in queries for w in counts[q]}), dtype=np.int64)
        table = np.zeros((len(words), len(queries)), np.float32)
        for column, q in enumerate(queries):
            for word, n in counts[q].items():
                table[np.searchsorted(words, known[word]), column] = n
        groups.append(Group(queries, words, weights[words], table))
    return groups


def _corpus_statistics(docs: DataFrame, known: dict[bytes, int]) -> tuple[np.ndarray, int, int]:
    """In how many documents each known word occurs, the documents with a word, and all their words."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(known) + 2, np.int64)
        for part in parts:
            for text in part.column(0):
                words = words_of(text.as_py())
                seen[-2] += bool(words)
                seen[-1] += len(words)
                seen[[known[w] for w in known.keys() & set(words)]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], names=["word", "n"])

    total = np.zeros(len(known) + 2, np.int64)
    for r in docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[r.word] = r.n
    return total[:-2], int(total[-2]), int(total[-1])


class _Trees:
    """Collects documents and searches them in trees of bounded size."""

    def __init__(self, known: dict[bytes, int], groups: list[Group], n_docs: int, n_words: int, top: int):
        self.known, self.groups, self.n_docs, self.n_words = known, groups, n_docs, n_words
        self.best = [[Best(top) for _ in g.queries] for g in groups]
        self.at_once = max(1, TREE_CELLS // max(len(g.words) for g in groups))
        self._clear()

    def _clear(self) -> None:
        self.ids: list[int] = []
        self.row: list[int] = []
        self.word: list[int] = []
        self.value: list[int] = []

    def add(self, doc_id: int, text: str | None) -> None:
        words = words_of(text)
        counts = Counter(words)
        shared = self.known.keys() & counts.keys()
        if not shared:
            return
        damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * len(words) * self.n_docs // self.n_words
        for word in shared:
            n = counts[word]
            self.word.append(self.known[word])
            self.value.append(1_000_000_000 * n // (1000 * n + 12 * damping))
        self.row += [len(self.ids)] * len(shared)
        self.ids.append(doc_id)
        if len(self.ids) >= self.at_once:
            self.search()

    def search(self) -> None:
        ids, row, word, value = (np.array(x, dtype=np.int64) for x in (self.ids, self.row, self.word, self.value))
        self._clear()
        for group, best in zip(self.groups, self.best):
            place = np.minimum(np.searchsorted(group.words, word), len(group.words) - 1)
            held = group.words[place] == word
            rows, row_of = np.unique(row[held], return_inverse=True)
            if len(rows):
                values = np.zeros((len(rows), len(group.words)), np.float32)
                values[row_of, place[held]] = value[held]
                BallTree(values, group.weights, ids[rows]).search(group.counts, best)


def _search(docs: DataFrame, queries: list, id_type: DataType, top: int) -> DataFrame:
    """(query number, query id, doc_id, score): the best documents of each task for each (id, text) of ``queries``."""
    known, counts = _numbered([text for _, text in queries])
    frequency, n_docs, n_words = _corpus_statistics(docs, known)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in frequency.tolist()], dtype=np.int64)
    query_ids = pa.array([i for i, _ in queries], type=to_arrow_type(id_type))
    sent = docs.sparkSession.sparkContext.broadcast((known, _groups(known, counts, weights)))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = _Trees(*sent.value, n_docs, n_words, top)
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                trees.add(NO_ID if doc_id is None else doc_id, text.as_py())
        if trees.ids:
            trees.search()
        for group, best in zip(trees.groups, trees.best):
            numbers = pa.array(np.repeat(group.queries, [len(b.ids) for b in best]))
            ids = np.concatenate([b.ids for b in best])
            yield pa.RecordBatch.from_arrays([numbers, query_ids.take(numbers), pa.array(ids, mask=ids == NO_ID),
                                              pa.array(np.concatenate([b.scores for b in best]))], names=["query", "id", "doc_id", "score"])

    return docs.mapInArrow(run, f"query long, id {id_type.simpleString()}, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, query_id: str, top: int = TOP, doc_id: str = "doc_id", text_col: str = "text",
                   query_text: str = "text", sent_words: int = SENT_WORDS) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``top`` documents with a score above 0 for each query.

    Equal scores go to the smaller id, null ids come last. Null texts have no words; queries without words
    give no rows; repeated rows are documents and queries of their own. Queries are sent to the tasks in
    blocks of about ``sent_words`` words, with one pass over the documents for each. Document ids must be
    integers.
    """
    source = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    id_type = queries.schema[query_id].dataType
    asked = queries.select(F.col(f"`{query_id}`").alias("id"), F.col(f"`{query_text}`").alias("text")).where(F.length("text") > 0)
    blocks = max(1, -(-(asked.agg(F.sum(F.length("text"))).first()[0] or 0) // (2 * sent_words)))
    found = docs.sparkSession.createDataFrame([], f"block int, query long, id {id_type.simpleString()}, doc_id long, score long")
    for block in range(blocks):
        rows = [(r.id, r.text) for r in asked.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect() if words_of(r.text)]
        if rows:
            found = found.unionByName(_search(source, rows, id_type, top).withColumn("block", F.lit(block)))

    def best(df: DataFrame, *by) -> DataFrame:
        order = Window.partitionBy("block", "query", *by).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    # In two steps, as every task sends its best for every query.
    final = best(best(found, F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).drop("rank"))
    return final.select(F.col("id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score")


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that share most with each item of ``benchmark``."""
    return rank_documents(load(spark, root, "documents", "doc_id", "text"), load(spark, root, "benchmark", "item_id", "text"), "item_id")
