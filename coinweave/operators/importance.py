"""Scores addresses by how much of the money moving through the graph tends to reach them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.session import checkpointed

PASSED_ON = 0.85
ACCURACY = 0.001  # largest relative error of a score
STEPS_AT_ONCE = 5  # steps between two looks at how much the scores still grow


def _parts(edges: DataFrame, source: str, target: str) -> DataFrame:
    """(source, target, part): which part of what a vertex passes on goes to each target."""
    counted = edges.where((F.col("value") > 0) & (F.col("value") < float("inf")))
    pairs = counted.groupBy(source, target).agg(F.sum("value").alias("value"))
    totals = counted.groupBy(source).agg(F.sum("value").alias("total"))
    return pairs.join(totals, source).select(source, target, (F.col("value") / F.col("total")).alias("part"))


def address_importance(spends: DataFrame, payments: DataFrame) -> DataFrame:
    """(address, score) of every vertex that spends or is paid; the average score is 1.

    ``spends`` (src address, dst transaction, value) and ``payments`` (src transaction, dst address, value)
    carry score in proportion to their values, if these are finite and above 0. An address gets a base
    amount, the same for all, and PASSED_ON of what reaches it. What gets stuck where no edge leads on is
    spread over all addresses, which only raises the base amount. So scores are computed for a base of 1
    and then scaled to an average of 1.

    They only grow from step to step. If no score grows by more than a part d in a block of steps, it
    grows by at most d in each later block too, and what is left after n blocks is PASSED_ON to the power
    of their steps of all score there is. That bounds the error when the loop ends.
    """
    names = spends.select(F.col("src").alias("vid")).unionByName(payments.select(F.col("dst").alias("vid"))).where("vid IS NOT NULL").distinct()
    # Numbers in place of long names keep what each step moves small.
    addresses = checkpointed(names.withColumn("address", F.monotonically_increasing_id()))
    n = addresses.count()
    txs = checkpointed(spends.select(F.col("dst").alias("tx_vid")).join(payments.select(F.col("src").alias("tx_vid")), "tx_vid", "left_semi")
                       .distinct().withColumn("tx", F.monotonically_increasing_id()))
    # Shares are taken before transactions that pay nobody are left out: what they get is stuck, not passed to others.
    given = checkpointed(_parts(spends, "src", "dst").join(addresses.withColumnRenamed("vid", "src"), "src")
                         .join(txs.withColumnRenamed("tx_vid", "dst"), "dst").select("address", "tx", "part"))
    got = checkpointed(_parts(payments, "src", "dst").join(addresses.withColumnRenamed("vid", "dst"), "dst")
                       .join(txs.withColumnRenamed("tx_vid", "src"), "src").select("tx", "address", "part"))

    blocks = math.ceil(math.log(n / (1 - PASSED_ON) + 1) / (-STEPS_AT_ONCE * math.log(PASSED_ON))) + 1
    scores = addresses.select("address", F.lit(1.0).alias("score")).limit(0)  # those missing have the base of 1
    while True:
        new = scores
        for _ in range(STEPS_AT_ONCE):
            moved = (given.join(new, "address", "left").groupBy("tx")
                     .agg(F.sum(F.col("part") * F.coalesce("score", F.lit(1.0))).alias("moved")))
            new = (got.join(moved, "tx").groupBy("address")
                   .agg((1 + PASSED_ON * F.sum(F.col("part") * F.col("moved"))).alias("score")))
        new = checkpointed(new)
        growth = (new.join(scores.withColumnRenamed("score", "before"), "address", "left")
                  .agg(F.max(1 - F.coalesce("before", F.lit(1.0)) / F.col("score"))).first()[0])
        scores = new
        if growth is None or growth * (blocks + 1) <= ACCURACY:
            break
    found = addresses.join(scores, "address", "left").select(F.col("vid").alias("address"), F.coalesce("score", F.lit(1.0)).alias("score"))
    average = found.agg(F.avg("score")).first()[0]
    return found.withColumn("score", F.col("score") / F.lit(average))
