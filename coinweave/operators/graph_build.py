"""Projection of the ledger into the address/transaction graph, and merging into a store.

Lean graph: transaction vertices (from stored transactions, coinbase included) and two edge
types, ``input_to_tx`` (address -> tx, rank = input index) and ``tx_to_output`` (tx -> address,
rank = output index), identified by ``(src, dst, rank)``. Rich graph: address vertices too, and
edges carrying all ledger properties, with defensive cleaning. Address vertex ids are
``addr:<address>``, transaction vertex ids ``tx:<txid>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir, nonempty

VERTEX_COLUMNS = ["vid", "txid", "hash", "block_hash", "block_height", "block_time"]
INPUT_EDGE_COLUMNS = ["src", "dst", "rank", "txid", "input_index", "utxo_txid", "utxo_vout", "value"]
OUTPUT_EDGE_COLUMNS = ["src", "dst", "rank", "utxo_txid", "utxo_vout", "value"]
EDGE_ID = ["src", "dst", "rank"]


def addr_vid(c) -> F.Column:
    return F.concat(F.lit("addr:"), F.col(c) if isinstance(c, str) else c)


def tx_vid(c) -> F.Column:
    return F.concat(F.lit("tx:"), F.col(c) if isinstance(c, str) else c)


def strip_vid(c, prefix: str) -> F.Column:
    return F.expr(f"substring({c}, {len(prefix) + 1})")


def one_per_identity(df: DataFrame, identity: list[str], first: list[str]) -> DataFrame:
    """Keep one row per identity: greatest ``first`` columns, then greatest remaining columns."""
    rest = [c for c in df.columns if c not in identity and c not in first]
    win = df.groupBy(*identity).agg(F.max(F.struct(*first, *rest)).alias("_w"))
    return win.select(*identity, *[F.col(f"_w.{c}").alias(c) for c in first + rest]).select(*df.columns)


def tx_vertices(final_txs: DataFrame) -> DataFrame:
    """One vertex per final transaction with a non-empty txid, coinbase included."""
    return final_txs.where(nonempty("txid")).select(
        tx_vid("txid").alias("vid"), "txid", "hash", "block_hash", "block_height", "block_time",
        F.col("transaction_month").alias("month"))


def input_edges(valid: DataFrame, with_height: bool = False) -> DataFrame:
    """Spend edges address -> tx from valid debits with non-empty address, txid and utxo_txid.

    Rows mapping to one identity (only possible for direction spellings differing in case)
    collapse to one: highest revision, then latest block.
    """
    d = valid.where((lower_dir() == "input") & nonempty("address") & nonempty("txid") & nonempty("utxo_txid"))
    e = d.select(addr_vid("address").alias("src"), tx_vid("txid").alias("dst"), F.col("source_index").alias("rank"),
                 "txid", F.col("source_index").alias("input_index"), "utxo_txid", "utxo_vout",
                 F.col("value").cast("double").alias("value"), F.col("address_month").alias("month"),
                 F.col("revision").alias("_rev"), F.col("block_height").alias("_bh"))
    one = one_per_identity(e, EDGE_ID, ["_rev", "_bh"]).drop("_rev")
    return one.withColumnRenamed("_bh", "block_height") if with_height else one.drop("_bh")


def output_edges(valid: DataFrame, with_height: bool = False) -> DataFrame:
    """Payment edges tx -> address from valid credits with non-empty address and txid; parallel
    payments to one address stay apart by rank (the output index)."""
    c = valid.where((lower_dir() == "output") & nonempty("address") & nonempty("txid"))
    e = c.select(tx_vid("txid").alias("src"), addr_vid("address").alias("dst"), F.col("utxo_vout").alias("rank"),
                 "utxo_txid", "utxo_vout", F.col("value").cast("double").alias("value"),
                 F.col("address_month").alias("month"),
                 F.col("revision").alias("_rev"), F.col("block_height").alias("_bh"))
    one = one_per_identity(e, EDGE_ID, ["_rev", "_bh"]).drop("_rev")
    return one.withColumnRenamed("_bh", "block_height") if with_height else one.drop("_bh")


def rich_vertices(valid: DataFrame) -> DataFrame:
    rows = valid.where(nonempty("address") & nonempty("txid"))
    addrs = rows.select("address").distinct().select(
        addr_vid("address").alias("vid"), F.lit("address").alias("kind"), "address",
        *[F.lit(None).cast(t).alias(c) for c, t in (("txid", "string"), ("hash", "string"), ("block_hash", "string"),
                                                     ("block_height", "bigint"), ("block_time", "bigint"))])
    first = rows.groupBy("txid").agg(F.min(F.struct("block_height", "direction", "source_index", "address",
                                                    "hash", "block_hash", "block_time")).alias("f"))
    txs = first.select(tx_vid("txid").alias("vid"), F.lit("tx").alias("kind"), F.lit(None).cast("string").alias("address"),
                       "txid", F.col("f.hash").alias("hash"), F.col("f.block_hash").alias("block_hash"),
                       F.col("f.block_height").alias("block_height"), F.col("f.block_time").alias("block_time"))
    return addrs.unionByName(txs)


def _finite_or_zero(c: F.Column) -> F.Column:
    d = c.cast("double")
    bad = d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(d)


def rich_edges(final_ledger: DataFrame) -> DataFrame:
    """Every accepted ledger row as an edge with all ledger properties, cleaned: text null -> '',
    integers null -> 0, amounts as doubles with non-finite or null -> 0.0. One row per
    (edge_type, src, dst, rank): highest revision, then latest block_height."""
    d = lower_dir()
    rows = final_ledger.where(nonempty("address") & nonempty("txid") & d.isin("input", "output"))
    is_in = d == "input"
    txt = lambda c: F.coalesce(F.col(c), F.lit(""))
    num = lambda c: F.coalesce(F.col(c).cast("bigint"), F.lit(0).cast("bigint"))
    e = rows.select(
        F.when(is_in, F.lit("input_to_tx")).otherwise(F.lit("tx_to_output")).alias("edge_type"),
        F.when(is_in, addr_vid("address")).otherwise(tx_vid("txid")).alias("src"),
        F.when(is_in, tx_vid("txid")).otherwise(addr_vid("address")).alias("dst"),
        F.when(is_in, num("source_index")).otherwise(num("utxo_vout")).alias("rank"),
        d.alias("direction"), txt("txid").alias("txid"), txt("hash").alias("hash"), txt("block_hash").alias("block_hash"),
        num("block_height").alias("block_height"), num("block_time").alias("block_time"),
        txt("utxo_txid").alias("utxo_txid"), num("utxo_vout").alias("utxo_vout"), num("source_index").alias("source_index"),
        _finite_or_zero(F.col("value")).alias("value"), _finite_or_zero(F.col("value_delta")).alias("value_delta"),
        num("revision").alias("revision"))
    return one_per_identity(e, ["edge_type"] + EDGE_ID, ["revision", "block_height"])


def rejected_ledger_rows(final_ledger: DataFrame) -> DataFrame:
    """Final ledger rows a graph projection skips, with the first reason that applies."""
    reason = (F.when(~nonempty("address"), F.lit("empty_address"))
               .when(~nonempty("txid"), F.lit("empty_txid"))
               .when(~lower_dir().isin("input", "output"), F.lit("unknown_direction")))
    return (final_ledger.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("address", "direction", "txid", "source_index", "block_height", "reason"))


def upsert(store: DataFrame, batch: DataFrame, identity: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` into ``store`` by identity, the batch replacing the store's row.

    Returns (merged rows, one-row counts: rows_before, inserted, overwritten, rows_after).
    Nothing is deleted, so replaying a batch leaves the store unchanged.
    """
    cols = store.columns
    b = batch.select(*cols)
    merged = b.unionByName(store.join(b.select(*identity), identity, "left_anti"))
    flags = (store.select(*identity).withColumn("_s", F.lit(True))
             .join(b.select(*identity).withColumn("_b", F.lit(True)), identity, "full"))
    counts = flags.agg(
        F.count_if(F.col("_s").isNotNull()).alias("rows_before"),
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNull()).alias("inserted"),
        F.count_if(F.col("_b").isNotNull() & F.col("_s").isNotNull()).alias("overwritten"),
        F.count(F.lit(1)).alias("rows_after"))
    return merged, counts
