"""Exact selection of the highest keys of a table without sorting all of it.

Weighted median-of-medians: each task reports the median of the keys that it still holds, and the median
of these medians, weighted by how many keys stand behind each, becomes the pivot. At least about an eighth
of the keys lies on either side of it, so every pass discards a guaranteed share until the pivot is the
cutoff. The driver sees one row per task and pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.llm.batches import stored

Key = tuple[int, int]
LOWEST, HIGHEST = -(2**63), 2**63 - 1
REWRITE = 8  # candidates are written anew once so many times fewer are left
_MEDIANS = "side long, n long, score long, tie long"


def _weighted_median(keys: list[tuple[int, int, int]]) -> Key:
    """The key of (score, tie, weight) rows at which half of the weight is reached."""
    keys = sorted(keys)
    half, seen = sum(k[2] for k in keys) / 2, 0
    for score, tie, weight in keys:
        seen += weight
        if seen >= half:
            return score, tie
    raise ValueError("no keys")


def _around(keys: DataFrame, low: Key, high: Key, pivot: Key) -> list[list[tuple[int, int, int]]]:
    """Keys strictly between ``low`` and ``high`` that lie below (0), at (1) and above (2) the pivot: per
    task their median and number."""

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        medians: list[list[tuple[int, int, int]]] = [[], [], []]
        for part in parts:
            score, tie = (part.column(i).to_numpy() for i in range(2))

            def over(key: Key) -> np.ndarray:
                return (score > key[0]) | ((score == key[0]) & (tie > key[1]))

            def under(key: Key) -> np.ndarray:
                return (score < key[0]) | ((score == key[0]) & (tie < key[1]))

            inside = over(low) & under(high)
            for side, held in enumerate((inside & under(pivot), inside & ~under(pivot) & ~over(pivot), inside & over(pivot))):
                n = int(held.sum())
                if n:
                    s, t = score[held], tie[held]
                    middle = np.partition(s, n // 2)[n // 2]
                    rank = n // 2 - int((s < middle).sum())
                    medians[side].append((int(middle), int(np.partition(t[s == middle], rank)[rank]), n))
        rows = [(side, sum(m[2] for m in found), *_weighted_median(found)) for side, found in enumerate(medians) if found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["side", "n", "score", "tie"])

    near = keys.where(F.col("score").between(low[0], high[0]))
    sides: list[list[tuple[int, int, int]]] = [[], [], []]
    for r in near.mapInArrow(run, _MEDIANS).collect():
        sides[r.side].append((r.score, r.tie, r.n))
    return sides


def cutoff(keys: DataFrame, k: int) -> Key | None:
    """The ``k``-th highest (score, tie) of ``keys``, two columns of non-null longs; None if there are
    fewer. ``keys`` is read once per pass and should be a stored table."""
    low, high = (LOWEST, LOWEST), (HIGHEST, HIGHEST)
    keys = keys.select("score", "tie")
    below, at, above = _around(keys, low, high, low)
    held = sum(n for *_, n in above)
    if k < 1 or k > held:
        return None
    pivot, written = _weighted_median(above), held
    while True:
        below, at, above = _around(keys, low, high, pivot)
        n_above, n_at = (sum(n for *_, n in side) for side in (above, at))
        if n_above < k <= n_above + n_at:
            return pivot
        if k <= n_above:
            low, held, rest = pivot, n_above, above
        else:
            high, k, rest = pivot, k - n_above - n_at, below
            held = sum(n for *_, n in below)
        if held * REWRITE < written and written > 1_000_000:
            keys, written = stored(keys.where(F.col("score").between(low[0], high[0])), "selection-candidates"), held
        pivot = _weighted_median(rest)


def with_rank(winners: DataFrame, order: list) -> DataFrame:
    """``winners`` with ``rank`` 1, 2, 3... in the given order, sorted and numbered without one task
    seeing them all."""
    low_bits = 33  # monotonically_increasing_id holds the partition above these and the place in it below
    placed = stored(winners.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "sorted-winners")
    part = F.shiftright("_at", low_bits)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
    starts = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_start"))
    place = F.col("_at").bitwiseAND((1 << low_bits) - 1)
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("rank", F.col("_start") + place + 1).drop("_part", "_start", "_at"))
