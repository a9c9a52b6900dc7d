"""Ledger analytics over the signed address ledger and the stored fact tables.

Inputs are final (deduplicated) rows. Every aggregation groups on its natural key and relies on
Spark's partial (map-side) aggregation, so a hot address that holds a large share of all rows
is pre-reduced in each task before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.functions.exprs import is_blank, lower_dir, nonempty

WIDE = "decimal(38,8)"


def _wide_sum(c) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(WIDE)


def address_balance(valid: DataFrame) -> DataFrame:
    """Sum of signed amounts per address; zero balances stay."""
    return valid.groupBy("address").agg(F.sum("value_delta").cast(WIDE).alias("balance"))


def unspent_outputs(valid: DataFrame) -> DataFrame:
    """Credits without a debit on the same (address, utxo_txid, utxo_vout)."""
    cols = ["address", "utxo_txid", "utxo_vout"]
    credit = valid.where(lower_dir() == "output").select(*cols, "value")
    debit = valid.where(lower_dir() == "input").select(*cols)
    return credit.join(debit, cols, "left_anti")


def utxo_age_distribution(valid: DataFrame) -> DataFrame:
    """Unspent coins and their value per UTC month in which they were created."""
    cols = ["address", "utxo_txid", "utxo_vout"]
    credit = valid.where(lower_dir() == "output").select(*cols, "value", "address_month")
    debit = valid.where(lower_dir() == "input").select(*cols)
    return (credit.join(debit, cols, "left_anti").groupBy(F.col("address_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("utxo_count"), F.sum("value").cast(WIDE).alias("utxo_value")))


def received_by_address(valid: DataFrame) -> DataFrame:
    return (valid.where(lower_dir() == "output")
                 .groupBy("address").agg(F.sum("value").cast(WIDE).alias("value")))


def high_value_movements(valid: DataFrame, min_value=1, k: int = 100) -> DataFrame:
    """Addresses ranked by total credited value, at least ``min_value``, top ``k``.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task, so only ``k``
    rows per partition ever move.
    """
    top = (received_by_address(valid)
           .where(F.col("value") >= F.lit(min_value).cast(WIDE))
           .orderBy(F.col("value").desc(), F.col("address").asc())
           .limit(k))
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("value").desc(), F.col("address").asc())).cast("int"))


def new_address_activity(valid: DataFrame) -> DataFrame:
    is_out = lower_dir() == "output"
    per_block = valid.groupBy("block_height", "address").agg(
        _wide_sum(F.when(is_out, F.col("value"))).alias("received"),
        _wide_sum(F.when(~is_out, F.col("value"))).alias("spent"))
    first = valid.groupBy("address").agg(F.min("block_height").alias("_first"))
    return (per_block.join(first, "address")
            .select("block_height", "address", "received", "spent",
                    (F.col("block_height") == F.col("_first")).alias("is_new")))


def block_unique_addresses(valid: DataFrame) -> DataFrame:
    return valid.groupBy("block_height").agg(F.count_distinct("address").alias("unique_addresses"))


def month_address_stats(final_ledger: DataFrame) -> DataFrame:
    return final_ledger.groupBy("address_month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("address").alias("unique_addresses"))


def block_address_stats(final_ledger: DataFrame) -> DataFrame:
    return final_ledger.groupBy("address_month", "block_height", "block_hash").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("address").alias("unique_addresses"))


def block_value_totals(final_outputs: DataFrame, final_inputs: DataFrame) -> DataFrame:
    out = final_outputs.groupBy("block_height").agg(F.sum("value").alias("_o"))
    inp = final_inputs.groupBy("block_height").agg(F.sum("prevout_value").alias("_p"))
    return (out.join(inp, "block_height", "full")
            .select("block_height",
                    F.coalesce(F.col("_o"), F.lit(0)).cast(WIDE).alias("output_sum"),
                    F.coalesce(F.col("_p"), F.lit(0)).cast(WIDE).alias("prevout_sum")))


def block_address_sides(valid: DataFrame) -> DataFrame:
    """Per height: distinct debit addresses, credit addresses, both and either.

    One pass: group on (height, address) with a flag per side, then count per height.
    """
    per = valid.groupBy("block_height", "address").agg(
        F.bool_or(lower_dir() == "input").alias("_in"),
        F.bool_or(lower_dir() == "output").alias("_out"))
    return per.groupBy("block_height").agg(
        F.count_if(F.col("_in")).alias("input_addresses"),
        F.count_if(F.col("_out")).alias("output_addresses"),
        F.count_if(F.col("_in") & F.col("_out")).alias("both_sides"),
        F.count(F.lit(1)).alias("total_unique"))


def address_profile(valid: DataFrame) -> DataFrame:
    is_out = lower_dir() == "output"
    prof = valid.groupBy("address").agg(
        F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
        F.min("block_time").alias("first_time"), F.max("block_time").alias("last_time"),
        _wide_sum(F.when(is_out, F.col("value"))).alias("received"),
        _wide_sum(F.when(~is_out, F.col("value"))).alias("sent"),
        _wide_sum(F.col("value_delta")).alias("balance"),
        F.count_distinct("txid").alias("tx_count"))
    utxo = unspent_outputs(valid).groupBy("address").agg(
        F.count(F.lit(1)).alias("utxo_count"), F.sum("value").alias("_uv"))
    return (prof.join(utxo, "address", "left")
            .select("address", "first_height", "last_height", "first_time", "last_time",
                    "received", "sent", "balance",
                    "tx_count",
                    F.coalesce(F.col("utxo_count"), F.lit(0)).cast("bigint").alias("utxo_count"),
                    F.coalesce(F.col("_uv"), F.lit(0)).cast(WIDE).alias("utxo_value")))


def utxo_spend_chains(valid: DataFrame, month: int, import_start: int = 200901, with_height: bool = False) -> DataFrame:
    """Each spend of ``month`` linked to the credit it consumed, created in
    ``import_start..month``; an equi-join on the coin's identity."""
    keys = ["address", "utxo_txid", "utxo_vout"]
    deb = (valid.where((lower_dir() == "input") & (F.col("address_month") == month))
                .select(*keys, F.col("txid").alias("spending_txid"),
                        F.col("source_index").alias("input_index"), F.col("value").alias("input_value"),
                        F.col("block_height").alias("height")))
    cre = (valid.where((lower_dir() == "output") & F.col("address_month").between(import_start, month))
                .select(*keys, F.col("value").alias("output_value"), F.col("address_month").alias("output_month")))
    j = deb.join(cre, keys)
    return j.select(
        "address", F.col("utxo_txid").alias("prev_txid"), F.col("utxo_vout").alias("prev_vout"),
        "spending_txid", "input_index", "input_value", "output_value", "output_month",
        F.concat(F.lit("addr:"), "address").alias("address_vid"),
        F.concat(F.lit("tx:"), "utxo_txid").alias("prev_tx_vid"),
        F.concat(F.lit("tx:"), "spending_txid").alias("spending_tx_vid"), *(["height"] if with_height else []))


def addressless_outputs(final_outputs: DataFrame, height=None, limit: int = 100) -> DataFrame:
    df = final_outputs.where(is_blank("scriptPubKey_address"))
    if height is not None:
        df = df.where(F.col("block_height") == height)
    return (df.orderBy("block_height", "txid", "vout_index").limit(limit)
              .select("block_height", "txid", "vout_index", "n", "value", "scriptPubKey_type", "scriptPubKey_address"))


def addressless_inputs(final_inputs: DataFrame, height=None, limit: int = 100) -> DataFrame:
    df = final_inputs.where(is_blank("prevout_scriptPubKey_address"))
    if height is not None:
        df = df.where(F.col("block_height") == height)
    return (df.orderBy("block_height", "txid", "vin_index").limit(limit)
              .select("block_height", "txid", "vin_index", "coinbase", "vin_txid", "vin_vout",
                      "prevout_scriptPubKey_type"))


def expected_graph_counts(final_txs: DataFrame, valid: DataFrame) -> DataFrame:
    tx = (final_txs.where(nonempty("txid")).groupBy(F.col("transaction_month").alias("month"))
                   .agg(F.count(F.lit(1)).alias("tx_count")))
    inp = (valid.where((lower_dir() == "input") & nonempty("address") & nonempty("txid") & nonempty("utxo_txid"))
                .groupBy(F.col("address_month").alias("month")).agg(F.count(F.lit(1)).alias("input_count")))
    out = (valid.where((lower_dir() == "output") & nonempty("address") & nonempty("txid"))
                .groupBy(F.col("address_month").alias("month")).agg(F.count(F.lit(1)).alias("output_count")))
    j = tx.join(inp, "month", "full").join(out, "month", "full")
    return j.select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ("tx_count", "input_count", "output_count")])
