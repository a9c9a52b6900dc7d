"""Packing training examples under several limits at once (vector bin packing).

An example is a text, optionally after a prompt that bears no loss. Each sequence has limits on its
tokens, on its segments and on its loss-bearing tokens. Examples go, largest first, to the open
sequence with the largest dot product of demand and free room. What stays free is filled by cutting
examples, and the last sequences are cut to powers of two, which need no padding.

Every task packs its own rows in blocks, so nothing is shuffled and memory is bounded by a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from coinweave.llm.batches import load
from coinweave.llm.tokens import END_ID, WordEncoder, vocabulary_path


@dataclass(frozen=True)
class Limits:
    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


@dataclass
class Sequence:
    """Pieces (example, start, length) in order, with what they use of each limit."""

    pieces: list[tuple[int, int, int]] = field(default_factory=list)
    tokens: int = 0
    loss: int = 0


def _loss(start: int, length: int, loss_from: int) -> int:
    return max(0, start + length - max(start, loss_from))


def _pieces_within(length: int, loss_from: int, limits: Limits) -> Iterator[tuple[int, int]]:
    """Cuts one example into (start, length) that each fit an empty sequence."""
    start = 0
    while start < length:
        n = min(limits.tokens, length - start)
        n -= max(0, _loss(start, n, loss_from) - limits.loss_tokens)
        yield start, n
        start += n


def _place(pieces: list[tuple[int, int, int]], loss_from: list[int], limits: Limits) -> list[Sequence]:
    """The dot-product heuristic: each piece joins the sequence whose free room fits its shape best."""
    whole = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
    demand = {p: np.array([p[2], 1, _loss(p[1], p[2], loss_from[p[0]])]) / whole for p in pieces}
    found: list[Sequence] = []
    room = np.empty((64, 3))
    for piece in sorted(pieces, key=lambda p: (-demand[p].max(), p)):
        need = demand[piece]
        free = room[: len(found)]
        score = np.where((free >= need - 1e-9).all(axis=1), free @ need, -1.0)
        at = int(score.argmax()) if len(found) else -1
        if at < 0 or score[at] < 0:
            at = len(found)
            if at == len(room):
                room = np.concatenate([room, np.empty_like(room)])
            found.append(Sequence())
            room[at] = 1.0
        room[at] -= need
        s = found[at]
        s.pieces.append(piece)
        s.tokens += piece[2]
        s.loss += _loss(piece[1], piece[2], loss_from[piece[0]])
    return found


def _fill(found: list[Sequence], loss_from: list[int], limits: Limits) -> None:
    """Fills free room of the fullest sequences with cuts from the emptiest ones."""
    found.sort(key=lambda s: -s.tokens)
    to, giver = 0, len(found) - 1
    while to < giver:
        a, b = found[to], found[giver]
        if a.tokens == limits.tokens or len(a.pieces) >= limits.segments:
            to += 1
        elif not b.pieces:
            giver -= 1
        else:
            example, start, length = b.pieces.pop()
            n = min(limits.tokens - a.tokens, length)
            loss = _loss(start, n, loss_from[example])
            if a.loss + loss > limits.loss_tokens:
                b.pieces.append((example, start, length))
                to += 1
                continue
            a.pieces.append((example, start, n))
            a.tokens, a.loss = a.tokens + n, a.loss + loss
            b.tokens, b.loss = b.tokens - n, b.loss - loss
            if n < length:
                b.pieces.append((example, start + n, length - n))


def _powers_of_two(s: Sequence) -> Iterator[list[tuple[int, int, int]]]:
    """Cuts a part-filled sequence into sequences whose lengths are powers of two."""
    rest, left = s.pieces[::-1], s.tokens
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        taken = []
        while size:
            example, start, length = rest.pop()
            n = min(size, length)
            taken.append((example, start, n))
            if n < length:
                rest.append((example, start + n, length - n))
            size -= n
        yield taken


def pack_block(lengths: list[int], loss_from: list[int], limits: Limits) -> list[list[tuple[int, int, int]]]:
    """Sequences of (example, start, length); every token of every example lies in exactly one."""
    full, pieces = [], []
    for example, n in enumerate(lengths):
        for start, size in _pieces_within(n, loss_from[example], limits):
            (full if size == limits.tokens else pieces).append((example, start, size))
    found = _place(pieces, loss_from, limits)
    _fill(found, loss_from, limits)
    done = [[p] for p in full]
    for s in found:
        if s.tokens == limits.tokens:
            done.append(s.pieces)
        else:
            done.extend(_powers_of_two(s))
    return done


def pack_texts(df: DataFrame, id_col: str, text_col: str, vocabulary: str, prompt_col: str | None = None,
               limits: Limits = Limits(), block_tokens: int = 2_000_000) -> DataFrame:
    """Packs every row of ``df``; one row per piece.

    Returns the id column, ``start`` and ``length`` of the piece in its example, its token ``ids``
    (little-endian unsigned 32-bit), ``example_tokens``, ``sequence_id`` and its ``offset`` there.
    An example is its prompt, its text and one end token. Null texts and prompts count as empty, so
    such a row still has its end token. Rows are packed as they are: repeated rows and null ids are
    examples of their own, other columns are ignored, and an empty table gives an empty result.
    """
    source = df.select(F.col(id_col), F.col(text_col).alias("_text"),
                       (F.col(prompt_col) if prompt_col else F.lit(None).cast("string")).alias("_prompt"))
    long = [StructField(c, LongType(), False) for c in ("start", "length", "example_tokens", "sequence_id", "offset")]
    schema = StructType([source.schema[0], *long[:2], StructField("ids", BinaryType(), False), *long[2:]])
    end = np.array([END_ID], dtype="<u4").tobytes()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary)
        sequence_id = TaskContext.get().partitionId() << 33
        names, ids, loss_from, held = [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            out: list[tuple] = []
            for pieces in pack_block([len(x) // 4 for x in ids], loss_from, limits):
                offset = 0
                for example, start, n in pieces:
                    out.append((names[example], start, n, ids[example][4 * start : 4 * (start + n)],
                                len(ids[example]) // 4, sequence_id, offset))
                    offset += n
                sequence_id += 1
            columns = list(zip(*out))
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(columns, kinds)], names=schema.names)

        for part in parts:
            kind = part.schema.types[0]
            for name, text, prompt in zip(*[c.to_pylist() for c in part.columns]):
                before = encoder.encode(prompt)
                names.append(name)
                ids.append(before + encoder.encode(text) + end)
                loss_from.append(len(before) // 4)
                held += len(ids[-1]) // 4
                if held >= block_tokens:
                    yield from flush()
                    names, ids, loss_from, held = [], [], [], 0
        if ids:
            yield from flush()

    return source.mapInArrow(run, schema)


def packed_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """The packed pieces of documents, each with the CRC-32 of its ids."""
    packed = pack_texts(docs, "doc_id", "text", vocabulary)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Packs the table ``documents`` into sequences of at most 2048 tokens."""
    return packed_documents(load(spark, root, "documents", "doc_id", "text"), vocabulary_path())
