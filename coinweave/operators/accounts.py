"""Questions about addresses and their owners: statements, counterparties, funding, wallets and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir, nonempty
from coinweave.operators.running import with_running_total
from coinweave.operators.traversal import connected_components

WIDE = "decimal(38,8)"
SLICE_HEIGHTS = 1000  # blocks whose rows of one address are summed in one task


def balance_history(valid: DataFrame) -> DataFrame:
    """Per address and block: what it received and sent, and its balance after the block."""
    is_credit = lower_dir() == "output"
    zero = F.lit(0)
    per_block = valid.groupBy("address", "block_height").agg(
        F.max("block_time").alias("block_time"),
        F.coalesce(F.sum(F.when(is_credit, F.col("value"))), zero).cast(WIDE).alias("received"),
        F.coalesce(F.sum(F.when(~is_credit, F.col("value"))), zero).cast(WIDE).alias("sent"),
        F.count_distinct("txid").alias("txs"), F.sum("value_delta").cast(WIDE).alias("_delta"))
    running = with_running_total(per_block, ["address"], F.floor(F.col("block_height") / SLICE_HEIGHTS), "block_height", "_delta", "balance")
    return running.select("address", "block_height", "block_time", "received", "sent", "txs", F.col("balance").cast(WIDE).alias("balance"))


def address_counterparties(valid: DataFrame, addresses: DataFrame) -> DataFrame:
    """Whom each of ``addresses`` (address) paid or was paid by, from the other side's ledger rows.

    The given addresses' part is reduced to one row per transaction and role before the join, so each row
    of a counterparty counts once, and input-output pairs are never formed.
    """
    rows = valid.where(nonempty("address") & nonempty("txid")).withColumn("_credit", lower_dir() == "output")
    # A spender meets the credits of its transaction, a receiver the debits.
    roles = (rows.join(addresses.select("address").distinct(), "address", "left_semi")
             .select(F.col("address").alias("_given"), "txid", (~F.col("_credit")).alias("_credit")).distinct())
    met = rows.join(roles, ["txid", "_credit"]).where(F.col("address") != F.col("_given"))
    per_tx = met.groupBy("_given", "address", "_credit", "txid").agg(
        F.sum("value").alias("value"), F.min("block_height").alias("first"), F.max("block_height").alias("last"))
    return per_tx.groupBy("_given", "address", "_credit").agg(
        F.count(F.lit(1)).alias("txs"), F.sum("value").cast(WIDE).alias("value"), F.min("first").alias("first_height"),
        F.max("last").alias("last_height")).select(
        F.col("_given").alias("address"), F.col("address").alias("counterparty"),
        F.when(F.col("_credit"), "paid").otherwise("paid_by").alias("relation"), "txs", "value", "first_height", "last_height")


def address_first_funding(valid: DataFrame) -> DataFrame:
    """The transaction that first paid each address, and who paid in there."""
    rows = valid.where(nonempty("address") & nonempty("txid"))
    per_tx = (rows.where(lower_dir() == "output").groupBy("address", "txid")
              .agg(F.min("block_height").alias("h"), F.sum("value").cast(WIDE).alias("received"),
                   F.min(F.struct("source_index", "block_height", "block_hash", "block_time")).alias("at")))
    first = per_tx.groupBy("address").agg(F.min(F.struct("h", "txid", "received", "at")).alias("f")).select("address", "f.txid", "f.received", "f.at")
    payers = (rows.where(lower_dir() == "input").groupBy("txid", "address").agg(F.min("source_index").alias("i"))
              .groupBy("txid").agg(F.min(F.struct("i", "address")).alias("p"), F.count(F.lit(1)).alias("funders")))
    return first.join(payers, "txid", "left").select(
        "address", "txid", "at.block_height", "at.block_hash", "at.block_time", "received", F.col("p.address").alias("funder"),
        F.coalesce("funders", F.lit(0)).cast("bigint").alias("funders"))


def wallets(valid: DataFrame) -> DataFrame:
    """(address, wallet): addresses that spend together, directly or over other transactions, share the
    wallet named by the smallest of them; any other address is its own."""
    rows = valid.where(nonempty("address") & nonempty("txid"))
    spenders = rows.where(lower_dir() == "input").select("txid", "address").distinct()
    # One link from each spender to the first of its transaction connects them all.
    first = spenders.groupBy("txid").agg(F.min("address").alias("b"))
    groups = connected_components(spenders.join(first, "txid").select(F.col("address").alias("a"), "b").distinct())
    return (rows.select("address").distinct().join(groups.withColumnRenamed("node", "address"), "address", "left")
            .select("address", F.coalesce("component", "address").alias("wallet")))


def wallet_flows(valid: DataFrame, owners: DataFrame) -> DataFrame:
    """Per paying and paid wallet of ``owners`` (address, wallet): transactions and the value credited."""
    rows = valid.where(nonempty("address") & nonempty("txid"))
    payers = (rows.where(lower_dir() == "input").groupBy("txid").agg(F.min("address").alias("address"))
              .join(owners, "address").select("txid", F.col("wallet").alias("payer")))
    paid = rows.where(lower_dir() == "output").groupBy("txid", "address").agg(F.sum("value").alias("value"))
    per_tx = (paid.join(owners, "address").groupBy("txid", F.col("wallet").alias("payee")).agg(F.sum("value").alias("value"))
              .join(payers, "txid", "left"))
    return (per_tx.groupBy(F.coalesce("payer", F.lit("")).alias("payer"), "payee")
            .agg(F.count(F.lit(1)).alias("txs"), F.sum("value").cast(WIDE).alias("value")))


def holdings_by_month(valid: DataFrame) -> DataFrame:
    """Per month and power of ten: how many addresses hold such a balance, and how much together.

    A balance enters its band in the month that it changes and leaves it in the next such month, so idle
    addresses cost nothing; the sums of entries and exits run over months and bands alone.
    """
    monthly = valid.groupBy("address", F.col("address_month").alias("month")).agg(F.sum("value_delta").cast("decimal(37,8)").alias("delta"))
    by_month = Window.partitionBy("address").orderBy("month")  # a row for each active month at most
    satoshis = F.abs(F.col("balance") * 100_000_000).cast("decimal(38,0)").cast("string")
    held = (monthly.withColumn("balance", F.sum("delta").over(by_month).cast("decimal(28,8)")).withColumn("until", F.lead("month").over(by_month))
            .where("balance > 0").withColumn("band", F.length(satoshis) - 9))
    moves = (held.select("month", "band", F.lit(1).alias("n"), "balance")
             .unionByName(held.where("until IS NOT NULL").select(F.col("until").alias("month"), "band", F.lit(-1).alias("n"), (-F.col("balance")).alias("balance")))
             .groupBy("month", "band").agg(F.sum("n").alias("n"), F.sum("balance").alias("balance")))
    grid = monthly.select("month").distinct().crossJoin(F.broadcast(moves.select("band").distinct()))  # months by a few dozen bands
    so_far = Window.partitionBy("band").orderBy("month")
    return (grid.join(moves, ["month", "band"], "left")
            .select(F.col("month").cast("int").alias("month"), "band", F.sum("n").over(so_far).alias("holders"), F.sum("balance").over(so_far).cast(WIDE).alias("balance"))
            .where("holders > 0"))
