"""Draws documents so that their word features resemble those of a target text collection.

Hashed n-grams are counted in all documents and in the target. A document's weight is its features' mean
log ratio of target to corpus frequency. Adding Gumbel noise to the weights and keeping the highest draws
without replacement, in proportion to the importance weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from coinweave.llm.batches import append_columns, load, stored
from coinweave.llm.decontamination import words_of
from coinweave.llm.selection import cutoff, with_rank

BUCKETS = 10_000
REMEMBERED = 200_000
LAST = 2**63 - 1
SCALE = 1000  # weights and scores are integers of so many parts


class _Buckets(dict):
    """Maps a feature to its bucket and remembers frequent ones."""

    def __init__(self, n: int):
        super().__init__()
        self.n = n

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.n
        return bucket

    def of(self, text: str | None, longest: int) -> np.ndarray:
        """Buckets of all runs of up to ``longest`` consecutive words, repeats included."""
        words = words_of(text)
        parts = [np.fromiter(map(self.__getitem__, words), np.int64, len(words))]
        for n in range(2, longest + 1):
            runs = [b" ".join(run) for run in zip(*(words[i:] for i in range(n)))]
            parts.append(np.fromiter(map(self.__getitem__, runs), np.int64, len(runs)))
        return np.concatenate(parts)


def feature_counts(texts: DataFrame, text_col: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """Features in each bucket over all rows. Every task adds up its own before they are shuffled."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = _Buckets(buckets), np.zeros(buckets, np.int64)
        for part in parts:
            for text in part.column(0):
                counts += np.bincount(known.of(text.as_py(), longest), minlength=buckets)
        used = counts.nonzero()[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in texts.select(text_col).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds: the log of its smoothed frequency in the target over that in the corpus."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(SCALE * math.log((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int, seed: int, id_col: str = "doc_id", text_col: str = "text",
             longest: int = 1, min_words: int = 20, buckets: int = BUCKETS) -> DataFrame:
    """``docs`` without the text, with ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the documents with at least ``min_words`` words, ``percent`` % are drawn: those with the highest
    scores, ties to the smaller id. ``rank`` numbers them from 1 in that order and is null for all others.
    Null and empty texts have no features and weight 0. Repeated rows are documents of their own. Null ids
    draw their noise from an empty id and lose ties. Columns named like the new ones are replaced. The id
    must be an integer.
    """
    gains = bucket_gains(feature_counts(docs, text_col, longest, buckets), feature_counts(target, text_col, longest, buckets))

    def compute():
        known = _Buckets(buckets)

        def score(texts: list[str | None]) -> list[list[int]]:
            found = [gains[known.of(text, longest)] for text in texts]
            words = [len(g) if longest == 1 else len(words_of(text)) for g, text in zip(found, texts)]
            return [[len(g) for g in found], [int(g.sum()) // len(g) if len(g) else 0 for g in found], words]

        return score

    new = StructType([StructField(c, LongType()) for c in ("n_features", "weight", "_words")])
    kept = [c for c in docs.columns if c.lower() not in ("n_features", "weight", "score", "rank", "_words", "tie") and c != text_col]
    weighed = append_columns(docs, [text_col], new, compute).select(*[F.col(f"`{c}`") for c in kept], "n_features", "weight", "_words")
    number = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-SCALE * F.log(-F.log((number.cast("double") + 0.5) / 4294967296.0)))
    # The complement of an id orders smaller ids higher.
    scored = stored(weighed.withColumn("score", F.col("weight") + noise)
                    .withColumn("tie", F.bitwise_not(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST)))), "resampling-scores")

    eligible = F.col("_words") >= min_words
    wanted = percent * scored.where(eligible).count() // 100
    last = cutoff(scored.where(eligible), wanted)
    if last is None:
        return scored.drop("_words", "tie").withColumn("rank", F.lit(None).cast("long"))
    chosen = eligible & ((F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("tie") >= last[1])))
    # Copies of the last key can stand beyond the wanted number.
    drawn = with_rank(scored.where(chosen), [F.desc("score"), F.desc("tie")])
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where(~chosen), allowMissingColumns=True).drop("_words", "tie")


def document_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draws a tenth of ``documents`` to resemble ``benchmark`` in its words."""
    docs = load(spark, root, "documents", "doc_id", "text")
    return resample(docs, load(spark, root, "benchmark", "text"), percent=10, seed=2024)
