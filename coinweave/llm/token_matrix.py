"""Packed token matrices: best-fit-decreasing packing with a segment tree over free capacities.

Documents longer than a row are cut into full rows and a rest, without losing a token. Rests are
placed, longest first, into the row with the least free room that still fits. A row is stored as its
padded ids, the cumulative lengths of its segments, and positions that restart at each segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from coinweave.llm.batches import load
from coinweave.llm.tokens import END_ID, WordEncoder, vocabulary_path

PAD_ID = 0


class CapacityTree:
    """Rows by free capacity: finds the smallest capacity of at least ``need`` in O(log capacity)."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, capacity: int) -> None:
        self.rows[capacity].append(row)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (row, capacity) of the best fit; None if no row has that room."""
        node = need + self.size
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.size
        self._add(capacity, -1)
        return self.rows[capacity].pop(), capacity


def best_fit_decreasing(lengths: list[int], width: int) -> list[list[tuple[int, int, int]]]:
    """Rows of (document, start, length) that hold every token once, none longer than ``width``."""
    rows = [[(doc, start, width)] for doc, n in enumerate(lengths) for start in range(0, n - width + 1, width)]
    rests = [(n % width, doc) for doc, n in enumerate(lengths) if n % width]
    tree = CapacityTree(width)
    for n, doc in sorted(rests, key=lambda x: (-x[0], x[1])):
        row, free = tree.take(n) or (len(rows), width)
        if row == len(rows):
            rows.append([])
        rows[row].append((doc, lengths[doc] - n, n))
        if free > n:
            tree.put(row, free - n)
    return rows


def token_matrix(df: DataFrame, id_col: str, text_col: str, vocabulary: str, width: int = 2048,
                 block_tokens: int = 2_000_000) -> DataFrame:
    """One row per packed sequence of ``width`` ids.

    ``input_ids`` and ``positions`` are little-endian unsigned 16-bit (the vocabulary has fewer than
    65,536 ids); ``cu_seqlens`` are the cumulative segment lengths from 0; ``doc_ids`` and
    ``doc_starts`` say which tokens each segment holds; what follows the last cumulative length is
    padding. Null texts count as empty and leave one end token; repeated rows and null ids are
    documents of their own; an empty table gives an empty result; other columns are ignored.
    """
    source = df.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    schema = StructType([
        StructField("sequence_id", LongType()), StructField("n_tokens", IntegerType()),
        StructField("input_ids", BinaryType()), StructField("positions", BinaryType()),
        StructField("cu_seqlens", ArrayType(IntegerType())),
        StructField("doc_ids", ArrayType(source.schema[0].dataType)), StructField("doc_starts", ArrayType(LongType()))])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        sequence_id = TaskContext.get().partitionId() << 33
        names: list = []
        ids: list[np.ndarray] = []
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = best_fit_decreasing([len(x) for x in ids], width)
            for first in range(0, len(rows), 500):
                out = []
                for row in rows[first : first + 500]:
                    matrix, positions = np.full(width, PAD_ID, "<u2"), np.zeros(width, "<u2")
                    ends = [0]
                    for doc, start, n in row:
                        matrix[ends[-1] : ends[-1] + n] = ids[doc][start : start + n]
                        positions[ends[-1] : ends[-1] + n] = np.arange(n)
                        ends.append(ends[-1] + n)
                    out.append((sequence_id, ends[-1], matrix.tobytes(), positions.tobytes(), ends,
                                [names[p[0]] for p in row], [p[1] for p in row]))
                    sequence_id += 1
                kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(kind), pa.list_(pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*out), kinds)], names=schema.names)

        for part in parts:
            kind = part.schema.types[0]
            for name, text in zip(*[c.to_pylist() for c in part.columns]):
                names.append(name)
                ids.append(np.frombuffer(encoder.encode(text) + end, "<u4").astype("<u2"))
                held += len(ids[-1])
                if held >= block_tokens:
                    yield from flush()
                    names, ids, held = [], [], 0
        if ids:
            yield from flush()

    return source.mapInArrow(run, schema)


def write_token_matrix(matrix: DataFrame, path: str) -> None:
    """Writes the packed rows as Parquet files, into a folder that must not exist yet."""
    matrix.write.mode("errorifexists").parquet(path)


def document_matrix(spark: SparkSession, root: str) -> DataFrame:
    """The table ``documents`` as packed rows of 2048 ids."""
    return token_matrix(load(spark, root, "documents", "doc_id", "text"), "doc_id", "text", vocabulary_path())
