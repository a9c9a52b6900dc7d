"""Scores texts with a bigram model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often it followed that word, how
often it occurs at all, and one over the vocabulary. The mixture depends on how often the preceding
word was seen (its frequency bucket). Its weights are learned by expectation-maximisation on a part
of the training documents whose own counts are deleted first.

The counts grow with the corpus, so no task holds them all. Tasks read documents in blocks and count
the distinct words and word pairs of each. The counts are dealt by key into cells, summed there, and
each cell answers every block for the keys that it asked about. Frequent words cost no more than rare
ones, as a block sends each key once.

A block stays small in memory: what is computed for each token is computed for a span of them at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.llm.bag_minhash import mix
from coinweave.llm.batches import load, small_batches
from coinweave.session import work_dir

FOLDS, HELD_OUT, TUNING = 7, 2, 3
END = b""  # no word is empty
PAIR_BITS = 48
BUCKETS = 24
BINS_PER_OCTAVE = 2
LOWEST = 60 * BINS_PER_OCTAVE
SPAN = 1 << 17
RANGE_BITS = 4
_U = np.uint64

_ANSWERED = "block long, part int, ids array<{id}>, a binary, b binary, c binary, d binary, e binary"
_SENT = "place long, " + _ANSWERED


def _pack(values: np.ndarray) -> bytes:
    """Bytes of equal rank side by side, compressed: small and sorted numbers take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()
    return len(planes).to_bytes(7, "little") + bytes([values.dtype.itemsize]) + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, kind: str | None = None) -> np.ndarray:
    """The packed numbers; without a ``kind``, unsigned ones of the width that they were packed in."""
    size, kind = int.from_bytes(data[:7], "little"), kind or f"<u{data[7]}"
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _spans(n: int) -> Iterator[slice]:
    return (slice(first, first + SPAN) for first in range(0, n, SPAN))


def _pair_keys(tokens: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """A key for each token together with the one before; before a text stands the end of another."""
    before, keys = np.roll(tokens, 1), np.empty(len(tokens), dtype=_U)  # the last token of a block is an end, too
    for s in _spans(len(tokens)):
        keys[s] = mix(hashes[before[s]] * _U(0x9E3779B97F4A7C15) + hashes[tokens[s]]) >> _U(64 - PAIR_BITS)
    return keys


def _cells(keys: np.ndarray, bits: int, cells: int) -> np.ndarray:
    """Where the keys of each cell begin in sorted ``keys``."""
    return np.searchsorted((keys >> _U(bits - 32)) * _U(cells) >> _U(32), np.arange(cells + 1, dtype=_U))


def _counted(keys: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``keys``, which are overwritten, and their (2, n) counts in training and in tuning texts."""
    keys <<= _U(2)
    keys |= kind
    keys.sort()
    kind = (keys & _U(3)).astype(np.uint8)
    keys >>= _U(2)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.stack([np.add.reduceat(x, first, dtype=np.uint32) for x in (kind != 1, kind == 2)])


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


def _blocks(source: DataFrame, cells: int, block_tokens: int) -> DataFrame:
    """Of (id, text, held_out, tuning): one row with the tokens of each block, and its requests."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        words, ids, texts, flags, held = _Words(), [], [], [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            hashes, rank = np.unique(np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=_U), return_inverse=True)
            lengths = np.array([len(t) for t in texts], dtype=np.uint32)
            tokens = rank.astype(np.uint32)[np.concatenate(texts)]
            kind = np.repeat(np.array(flags, dtype=np.uint8), lengths)
            of_words = _counted(tokens.astype(_U), kind)[1]
            keys, of_pairs = _counted(_pair_keys(tokens, hashes), kind)
            at, to = _cells(hashes, 64, cells), _cells(keys, PAIR_BITS, cells)
            rows = [(-1 - block, block, -1, ids, _pack(hashes), _pack(tokens), _pack(lengths), _pack(np.array(flags, dtype=np.uint8)), None)]
            for c in range(cells):
                w, p = slice(at[c], at[c + 1]), slice(to[c], to[c + 1])
                if w.start < w.stop or p.start < p.stop:
                    rows.append((c, block, c, None, _pack(hashes[w]), _pack(of_words[:, w].ravel()), _pack(keys[p]), _pack(of_pairs[:, p].ravel()), None))
            yield _table(rows, schema)

        for part in parts:
            schema = _schema(part.schema.types[0], sent=True)
            for name, text, out, tune in zip(*[c.to_pylist() for c in part.columns]):
                found = (text or "").encode().lower().split()
                found.append(END)
                texts.append(np.fromiter(map(words.__getitem__, found), dtype=np.uint32, count=len(found)))
                ids.append(name)
                flags.append(1 if out else 2 if tune else 0)
                held += len(found)
                if held >= block_tokens:
                    yield from flush()
                    block += 1
                    words, ids, texts, flags, held = _Words(), [], [], [], 0
        if ids:
            yield from flush()

    return source.mapInArrow(run, _SENT.format(id=source.schema[0].dataType.simpleString()))


def _schema(id_type: pa.DataType, sent: bool = False) -> pa.Schema:
    fields = [("block", pa.int64()), ("part", pa.int32()), ("ids", pa.list_(id_type)), *((c, pa.binary()) for c in "abcde")]
    return pa.schema([("place", pa.int64()), *fields] if sent else fields)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), schema.types)], names=schema.names)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sums (2, n) counts over equal keys; returns the sums and those of each request's keys."""
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    every = np.concatenate([c.reshape(2, -1) for c in counts], axis=1)
    sums = np.stack([np.bincount(places, weights=x, minlength=len(distinct)) for x in every])
    sums = sums.astype(np.uint32 if sums.max(initial=0) < 2**32 else np.uint64)
    return sums, [sums[:, p] for p in np.split(places, np.cumsum([len(k) for k in keys])[:-1])]


def _answer(group: pa.Table) -> pa.Table:
    """Sums one cell and answers its requests; the tokens of a block pass unchanged."""
    schema = _schema(group.schema.field("ids").type.value_type)
    if group.column("part")[0].as_py() == -1:
        return group.select(schema.names).cast(schema)
    rows = group.select(["block", "part", "a", "b", "c", "d"]).to_pylist()
    of_words, words = _summed([_unpack(r["a"], "<u8") for r in rows], [_unpack(r["b"], "<u4") for r in rows])
    _, pairs = _summed([_unpack(r["c"], "<u8") for r in rows], [_unpack(r["d"], "<u4") for r in rows])
    out = [(r["block"], r["part"], None, _pack(w.ravel()), _pack(p.ravel()), None, None, None) for r, w, p in zip(rows, words, pairs)]
    totals = np.array([*of_words.sum(axis=1, dtype=np.int64), (of_words[0] > 0).sum()], dtype=np.int64)
    out.append((-1 - rows[0]["part"], -2, None, totals.tobytes(), None, None, None, None))
    return pa.Table.from_batches([_table(out, schema)])


def _resolve(group: pa.Table) -> pa.Table:
    """Joins a block's tokens with the answers: a word counts, b tokens, c lengths, d flags, e pair counts."""
    schema = _schema(group.schema.field("ids").type.value_type)
    if group.column("part")[0].as_py() == -2:
        return group.cast(schema)
    rows = sorted(group.to_pylist(), key=lambda r: r["part"])
    own, answers = rows[0], rows[1:]
    of_words = np.concatenate([_unpack(r["a"]).reshape(2, -1) for r in answers], axis=1)
    of_pairs = np.concatenate([_unpack(r["b"]).reshape(2, -1) for r in answers], axis=1)
    keys = _pair_keys(_unpack(own["b"], "<u4"), _unpack(own["a"], "<u8"))
    ranges = (keys >> _U(PAIR_BITS - RANGE_BITS)).astype(np.uint8)
    pairs, known = np.empty((2, len(keys)), dtype=of_pairs.dtype), 0
    for r in range(1 << RANGE_BITS):  # the answers are in the order of the keys
        at = np.flatnonzero(ranges == r)
        distinct, places = np.unique(keys[at], return_inverse=True)
        pairs[:, at] = of_pairs[:, known + places]
        known += len(distinct)
    return pa.Table.from_batches([_table([(own["block"], -1, own["ids"], _pack(of_words.ravel()), own["b"], own["c"], own["d"],
                                           _pack(pairs.ravel()))], schema)])


def frequency_bucket(counts: np.ndarray) -> np.ndarray:
    """0 for words never seen, then one bucket for each doubling of the count."""
    return np.minimum(np.frexp(counts.astype(float))[1], BUCKETS - 1)


@dataclass(frozen=True)
class Estimates:
    """What is known of some tokens: bucket of the word before, and the three estimates."""

    bucket: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    any: float

    @staticmethod
    def of(tokens: np.ndarray, before: np.ndarray, words: np.ndarray, pairs: np.ndarray, total: int, vocabulary: int) -> Estimates:
        before = words[before].astype(float)
        return Estimates(frequency_bucket(before), pairs / np.maximum(before, 1), words[tokens] / max(total, 1), 1 / (vocabulary + 1))

    def mixed(self, weights: np.ndarray) -> np.ndarray:
        w = weights[self.bucket]
        return w[:, 0] * self.pair + w[:, 1] * self.word + w[:, 2] * self.any


def learn_weights(bucket: np.ndarray, pair: np.ndarray, word: np.ndarray, any_word: float, n: np.ndarray, rounds: int = 60) -> np.ndarray:
    """Mixture weights per bucket by expectation-maximisation; ``n`` counts equal observations.

    A bucket without observations gets the weights learned from all.
    """

    def fit(p: np.ndarray, n: np.ndarray) -> np.ndarray:
        w = np.full(3, 1 / 3)
        for _ in range(rounds):
            part = p * w
            w = (part / part.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) / n.sum()
        # The last estimate alone is never zero, so it always keeps some weight.
        return (w + [0, 0, 1e-6]) / (1 + 1e-6)

    p = np.stack([pair, word, np.full(len(n), any_word)], axis=1)
    pooled = fit(p, n) if len(n) else np.array([0.0, 0.0, 1.0])
    return np.stack([fit(p[bucket == b], n[bucket == b]) if (bucket == b).any() else pooled for b in range(BUCKETS)])


def _bin(p: np.ndarray) -> np.ndarray:
    return np.where(p > 0, np.clip(np.rint(-np.log2(np.maximum(p, 1e-300)) * BINS_PER_OCTAVE), 0, LOWEST - 1), LOWEST).astype(int)


def _unbin(b: np.ndarray) -> np.ndarray:
    return np.where(b < LOWEST, 2.0 ** (-b / BINS_PER_OCTAVE), 0.0)


def _tune(resolved: DataFrame, total: int, vocabulary: int) -> np.ndarray:
    """Weights from the tuning documents, with their counts deleted.

    What reaches the driver is a histogram over buckets and half octaves of the two estimates, whose
    size does not depend on the corpus.
    """

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS * (LOWEST + 1) ** 2, dtype=np.int64)
        for part in parts:
            for i in range(part.num_rows):
                a, b, c, d, e = (part.column(x)[i].as_py() for x in "abcde")
                words, pairs, tokens = _unpack(a).reshape(2, -1), _unpack(e).reshape(2, -1), _unpack(b, "<u4")
                words, before = words[0] - words[1], np.roll(tokens, 1)
                tuning = np.flatnonzero(np.repeat(_unpack(d, "u1") == 2, _unpack(c, "<u4")))
                for at in map(tuning.__getitem__, _spans(len(tuning))):
                    found = Estimates.of(tokens[at], before[at], words, pairs[0, at] - pairs[1, at], total, vocabulary)
                    np.add.at(counts, (found.bucket * (LOWEST + 1) + _bin(found.pair)) * (LOWEST + 1) + _bin(found.word), 1)
        used = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["cell", "n"])

    rows = resolved.select("a", "b", "c", "d", "e").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    cell, n = (np.array([r[c] for r in rows], dtype=np.int64) for c in ("cell", "n"))
    rest, word = np.divmod(cell, LOWEST + 1)
    bucket, pair = np.divmod(rest, LOWEST + 1)
    return learn_weights(bucket, _unbin(pair), _unbin(word), 1 / (vocabulary + 1), n)


def _sums(words: np.ndarray, tokens: np.ndarray, pairs: np.ndarray, lengths: np.ndarray, total: int, vocabulary: int,
          weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """n_known, base_score and score of each text of a block."""
    starts, before = np.cumsum(lengths) - lengths, np.roll(tokens, 1)
    known = np.add.reduceat((words > 0)[tokens], starts, dtype=np.int64)
    base = np.add.reduceat(np.log10((words.astype(float) + 1) / (total + vocabulary + 1))[tokens], starts)
    logs = np.empty(len(tokens))
    for s in _spans(len(tokens)):
        logs[s] = np.log10(Estimates.of(tokens[s], before[s], words, pairs[s], total, vocabulary).mixed(weights))
    return known, base, np.add.reduceat(logs, starts)


def score_texts(docs: DataFrame, held_out: Column, tuning: Column, id_col: str = "doc_id", text_col: str = "text",
                block_tokens: int = 3_000_000) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    The model learns from all rows for which ``held_out`` is false, and its weights from those of
    them for which ``tuning`` is true. Tokens are the words between ASCII white space, with A-Z
    lower-cased, and one end of text, so null and empty texts have one token. ``base_score`` is the
    log10 probability under single words with add-one smoothing, ``score`` that of the model.
    Repeated rows and null ids are texts of their own; other columns are ignored; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    cells = int(spark.conf.get("spark.sql.shuffle.partitions"))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"), tuning.alias("tuning"))
    id_type = source.schema[0].dataType.simpleString()
    answered = _blocks(source, cells, block_tokens).groupBy("place").applyInArrow(_answer, _ANSWERED.format(id=id_type))
    path = f"{work_dir(spark, 'word-counts')}/blocks"
    with small_batches(spark):
        answered.groupBy("block").applyInArrow(_resolve, _ANSWERED.format(id=id_type)).write.option("compression", "none").parquet(path)
    stored = spark.read.schema(_ANSWERED.format(id=id_type)).parquet(path)
    totals = sum((np.frombuffer(r.a, np.int64) for r in stored.where("part = -2").select("a").collect()), np.zeros(3, np.int64))
    total, vocabulary = int(totals[0]), int(totals[2])
    resolved = stored.where("part = -1").drop("block", "part")
    weights = _tune(resolved, int(totals[0] - totals[1]), vocabulary)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for i in range(part.num_rows):
                a, b, c, d, e = (part.column(x)[i].as_py() for x in "abcde")
                lengths = _unpack(c, "<u4").astype(np.int64)
                sums = _sums(_unpack(a).reshape(2, -1)[0], _unpack(b, "<u4"), _unpack(e).reshape(2, -1)[0], lengths, total, vocabulary, weights)
                yield pa.RecordBatch.from_arrays(
                    [part.column("ids")[i].values, pa.array(_unpack(d, "u1") == 1), pa.array(lengths), pa.array(sums[0]),
                     pa.array(np.full(len(lengths), total, dtype=np.int64)), pa.array(sums[1]), pa.array(sums[2])],
                    names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    scored = resolved.mapInArrow(run, f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores every document by a model of the six sevenths of ``documents`` that are not held out."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS, F.lit(0))
    return score_texts(load(spark, root, "documents", "doc_id", "text"), fold == HELD_OUT, fold == TUNING)
