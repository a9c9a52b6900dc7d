"""Consistency of coins, fees and fee rates over stored transactions, inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.operators.running import with_running_total

WIDE = "decimal(38,8)"
FINDING = f"struct<code:string,difference:{WIDE}>"


def _finding(code: str, applies, difference=None):
    value = F.lit(None) if difference is None else difference
    return F.when(applies, F.struct(F.lit(code).alias("code"), value.cast(WIDE).alias("difference")))


def spend_findings(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Spends whose coin is missing, spent elsewhere too, younger, or of other value or owner.

    Coins and spends meet in one shuffle on the coin; every spend is judged beside its coin and the number
    of spends of the same coin.
    """
    text = F.coalesce("address", F.lit(""))
    coins = outputs.select(F.col("txid").alias("coin_txid"), F.col("vout_index").alias("coin_vout"), F.lit(None).cast("string").alias("txid"),
                           F.lit(None).cast("bigint").alias("vin_index"), "block_height", "value", F.col("scriptPubKey_address").alias("address"))
    spends = inputs.where("vin_txid IS NOT NULL AND vin_vout IS NOT NULL").select(
        F.col("vin_txid").alias("coin_txid"), F.col("vin_vout").alias("coin_vout"), "txid", "vin_index", "block_height",
        F.col("prevout_value").alias("value"), F.col("prevout_scriptPubKey_address").alias("address"))
    coin = Window.partitionBy("coin_txid", "coin_vout")
    is_coin = F.col("txid").isNull()
    met = (coins.unionByName(spends).withColumn("address", text)
           .withColumn("coin", F.max(F.when(is_coin, F.struct("block_height", "value", "address"))).over(coin))
           .withColumn("spends", F.count("txid").over(coin)).where(~is_coin))
    known = F.col("coin").isNotNull()
    found = F.array(_finding("COIN_MISSING", ~known), _finding("DOUBLE_SPEND", F.col("spends") > 1),
                    _finding("VALUE", known & ~(F.col("value").eqNullSafe(F.col("coin.value")) & F.col("value").isNotNull()), F.col("value") - F.col("coin.value")),
                    _finding("ADDRESS", known & (F.col("address") != F.col("coin.address"))),
                    _finding("SPENT_EARLY", known & (F.col("coin.block_height") > F.col("block_height"))))
    return (met.select("block_height", "txid", "vin_index", F.explode(F.array_compact(found)).alias("f"))
            .select("f.code", "block_height", "txid", "vin_index", "f.difference"))


def fee_findings(txs: DataFrame, inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Transactions without coinbase whose fee is not what their inputs exceed their outputs by."""
    null = F.lit(None)
    parts = (txs.select("txid", "block_height", F.lit(True).alias("stored"), "fee", null.cast("string").alias("coinbase"), null.cast("boolean").alias("input"),
                        null.cast("decimal(20,8)").alias("amount"))
             .unionByName(inputs.select("txid", null.cast("bigint").alias("block_height"), null.cast("boolean").alias("stored"),
                                        null.cast("decimal(20,8)").alias("fee"), "coinbase", F.lit(True).alias("input"), F.col("prevout_value").alias("amount")))
             .unionByName(outputs.select("txid", null.cast("bigint").alias("block_height"), null.cast("boolean").alias("stored"),
                                         null.cast("decimal(20,8)").alias("fee"), null.cast("string").alias("coinbase"), null.cast("boolean").alias("input"),
                                         (-F.col("value")).cast("decimal(20,8)").alias("amount"))))
    per_tx = parts.groupBy("txid").agg(F.max("block_height").alias("block_height"), F.max("stored").alias("stored"), F.max("fee").alias("fee"),
                                       F.count("coinbase").alias("coinbases"), F.count("input").alias("inputs"),
                                       F.coalesce(F.sum("amount"), F.lit(0)).alias("due"))
    wrong = F.col("fee").isNull() | (F.col("fee") != F.col("due"))
    return (per_tx.where(F.col("stored") & (F.col("inputs") > 0) & (F.col("coinbases") == 0) & wrong)
            .select(F.lit("FEE").alias("code"), "block_height", "txid", F.lit(None).cast("bigint").alias("vin_index"),
                    (F.col("fee") - F.col("due")).cast(WIDE).alias("difference")))


def fee_rates(txs: DataFrame) -> DataFrame:
    """Per day: transactions with a fee, their fees and size, and exact percentiles of satoshis per virtual byte.

    Equal rates are counted before any order is needed, and the counts are added up in slices of whole
    rates, so no task sorts a day.
    """
    paid = txs.where(F.col("fee").isNotNull() & (F.col("vsize") > 0))
    rate = (F.col("fee") * 100_000_000).cast("bigint").cast("double") / F.col("vsize")
    counted = (paid.select("transaction_date", "fee", "vsize", rate.alias("rate")).groupBy("transaction_date", "rate")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fees"), F.sum("vsize").alias("vsize")))
    so_far = with_running_total(counted, ["transaction_date"], F.floor("rate"), "rate", "n", "below")
    days = counted.groupBy("transaction_date").agg(F.sum("n").alias("txs"))

    def lowest(percent: int):
        return F.min(F.when(F.col("below") * 100 >= F.col("txs") * percent, F.col("rate"))).alias(f"rate_p{percent}")

    return (so_far.join(days, "transaction_date").groupBy("transaction_date")
            .agg(F.max("txs").alias("txs"), F.sum("fees").cast(WIDE).alias("fees"), F.sum("vsize").alias("vsize"), lowest(10), lowest(50), lowest(90)))
