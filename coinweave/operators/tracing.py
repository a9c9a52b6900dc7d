"""Follows value forward through all later spends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.session import checkpointed, work_dir

STEPS_AT_ONCE = 4  # hops between two looks at whether anything still moves
LEAST_AMOUNT = 0.000000005


def transaction_shares(given: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """(txid, share): which part of each transaction's value comes from the ``given`` ones (txid).

    Shares are linear in those of the transactions before, so the value that arrives by each number of hops
    is added up until none moves on. A hop reads only spends of what arrived by the hop before. Spends point
    back in time, so this ends. Given transactions keep share 1 and take nothing from others.
    """
    spark = given.sparkSession
    value = F.coalesce(F.col("prevout_value"), F.lit(0)).cast("double")
    totals = inputs.groupBy("txid").agg(F.sum(value).alias("total"))
    coins = outputs.select(F.col("txid").alias("vin_txid"), F.col("vout_index").alias("vin_vout"))
    spends = (inputs.join(coins, ["vin_txid", "vin_vout"], "left_semi").groupBy(F.col("vin_txid").alias("source"), "txid").agg(F.sum(value).alias("moved"))
              .join(totals, "txid").where("total > 0 AND moved > 0").join(given.select("txid"), "txid", "left_anti")
              .select("source", "txid", (F.col("moved") / F.col("total")).alias("part")))
    path = f"{work_dir(spark, 'spends')}/rows"
    spends.repartition("source").sortWithinPartitions("source").write.parquet(path)
    spends = spark.read.schema(spends.schema).parquet(path)

    arrived = given.select("txid", F.lit(1.0).alias("share"))
    parts = [arrived]
    while True:
        steps = []
        for _ in range(STEPS_AT_ONCE):
            arrived = (arrived.withColumnRenamed("txid", "source").join(spends, "source")
                       .groupBy("txid").agg(F.sum(F.col("share") * F.col("part")).alias("share")))
            steps.append(arrived)
        tagged = [s.withColumn("hop", F.lit(i)) for i, s in enumerate(steps)]
        found = tagged[0]
        for s in tagged[1:]:
            found = found.unionByName(s)
        found = checkpointed(found)
        parts.append(found.groupBy("txid").agg(F.sum("share").alias("share")))
        arrived = found.where(F.col("hop") == STEPS_AT_ONCE - 1).select("txid", "share")
        if arrived.isEmpty():
            break
    total = parts[0]
    for p in parts[1:]:
        total = total.unionByName(p)
    return total.groupBy("txid").agg(F.least(F.sum("share"), F.lit(1.0)).alias("share"))


def value_held(shares: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per address: the part of its unspent coins that ``shares`` (txid, share) accounts for."""
    spent = inputs.select(F.col("vin_txid").alias("txid"), F.col("vin_vout").alias("vout_index"))
    carried = F.col("share") * F.col("value").cast("double")
    return (outputs.join(shares, "txid").join(spent, ["txid", "vout_index"], "left_anti")
            .select(F.coalesce("scriptPubKey_address", F.lit("")).alias("address"), carried.alias("amount")).where(F.col("amount") >= LEAST_AMOUNT)
            .groupBy("address").agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("coins")))
