"""Neighbourhood, path and cluster questions over the graph store, joined back to the ledger
for exact values.

Seeds and targets are picked reproducibly: the first few distinct endpoint ids by seeded MD5.
They are a handful of values, fetched to the driver to form the (seed, target) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir, utc_month
from coinweave.operators import ledger as L
from coinweave.operators import traversal as TR
from coinweave.operators.graph_build import addr_vid
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.plans.common import valid
from coinweave.sources import tables as t

WIDE = "decimal(38,8)"


def _edges(spark, root):
    return t.read_table(spark, root, t.G_INPUTS), t.read_table(spark, root, t.G_OUTPUTS)


def seed_addresses(spark: SparkSession, root: str, n: int = 5, seed: str = "42") -> DataFrame:
    return TR.first_by_hash(t.read_table(spark, root, t.G_INPUTS), "src", seed, n, "seed")


def target_addresses(spark: SparkSession, root: str, n: int = 5, seed: str = "43") -> DataFrame:
    return TR.first_by_hash(t.read_table(spark, root, t.G_OUTPUTS), "dst", seed, n, "target")


def seed_target_pairs(spark: SparkSession, root: str) -> DataFrame:
    seeds = [r[0] for r in seed_addresses(spark, root).collect()]
    targets = [r[0] for r in target_addresses(spark, root).collect()]
    return spark.createDataFrame([(s, d) for s in seeds for d in targets], "src string, dst string")


def address_k_hop(spark: SparkSession, root: str, max_hops: int = 3, budget: int = 50_000_000) -> DataFrame:
    ie, oe = _edges(spark, root)
    return TR.address_k_hop(ie, oe, seed_addresses(spark, root), max_hops, budget)


def address_distance(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    ie, oe = _edges(spark, root)
    return TR.address_distance(ie, oe, seed_target_pairs(spark, root), max_hops)


def shortest_paths(spark: SparkSession, root: str, max_steps: int = 6) -> DataFrame:
    ie, oe = _edges(spark, root)
    return TR.shortest_paths(ie, oe, seed_target_pairs(spark, root), max_steps)


def find_paths(spark: SparkSession, root: str, max_steps: int = 4, budget: int = 10_000_000) -> DataFrame:
    ie, oe = _edges(spark, root)
    return TR.find_paths(ie, oe, seed_target_pairs(spark, root), max_steps, budget)


def transaction_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the latest month's address-transaction edges (not ownership)."""
    v = t.read_table(spark, root, t.G_VERTICES).select("vid", utc_month("block_time").alias("_m"))
    month = v.agg(F.max("_m")).first()[0]
    mv = v.where(F.col("_m") == F.lit(month)).select("vid")
    ie, oe = _edges(spark, root)
    e = (ie.join(mv, ie.dst == mv.vid, "left_semi").select(F.col("src").alias("a"), F.col("dst").alias("b"))
         .unionByName(oe.join(mv, oe.src == mv.vid, "left_semi").select(F.col("dst").alias("a"), F.col("src").alias("b"))))
    comp = TR.connected_components(e)
    return (comp.where(F.col("node").startswith("addr:"))
            .select(F.col("node").alias("address"), F.col("component").alias("cluster_id")))


def rank_reachable_by_received(spark: SparkSession, root: str, max_hops: int = 3, k: int = 20) -> DataFrame:
    reach = TR.address_k_hop(*_edges(spark, root), seed_addresses(spark, root), max_hops)
    # Only the reached addresses' ledger rows are deduplicated (address is part of the key).
    reached = reach.select(F.expr("substring(address, 6)").alias("address")).distinct()
    rows = valid_ledger(final_table(t.read_table(spark, root, t.LEDGER).join(reached, "address", "left_semi"), t.LEDGER))
    recv = L.received_by_address(rows).select(addr_vid("address").alias("address"), F.col("value").alias("_r"))
    j = reach.join(recv, "address", "left").withColumn("total_received", F.coalesce("_r", F.lit(0)).cast(WIDE))
    ranked = TR.rank_within(j, "seed", [F.col("total_received").desc(), F.col("address").asc()], k)
    return ranked.select("seed", "address", "hops", "total_received", "rank")


def trace_funds(spark: SparkSession, root: str, max_steps: int = 6, pairs: DataFrame | None = None) -> DataFrame:
    """Transactions along every shortest path with their block and exact ledger values.

    ``pairs`` (src, dst) names the addresses' vertices; by default seeds and targets are picked. The
    empty path from an address to itself has no transactions.
    """
    pairs = seed_target_pairs(spark, root) if pairs is None else pairs
    paths = TR.shortest_paths(*_edges(spark, root), pairs, max_steps).where(F.size("ranks") > 0)
    # Vertex ids and edge ranks interleaved: addr:a>0>tx:t>1>addr:b
    pid = F.array_join(F.transform("path", lambda x, i: F.when(
        i < F.size("ranks"), F.concat(x, F.lit(">"), F.element_at("ranks", i + 1).cast("string"))).otherwise(x)), ">")
    p = paths.select("src", "dst", "path", "ranks", pid.alias("path_id"))
    steps = p.select("src", "dst", "path_id", "path", "ranks",
                     F.explode(F.sequence(F.lit(1), F.floor((F.size("path") - 1) / 2).cast("int"))).alias("step"))
    s = steps.select(
        "src", "dst", "path_id", F.col("step").cast("int").alias("step"),
        F.expr("substring(element_at(path, 2 * step), 4)").alias("txid"),
        F.expr("substring(element_at(path, 2 * step - 1), 6)").alias("_from"),
        F.expr("element_at(ranks, 2 * step - 1)").alias("_in_rank"),
        F.expr("substring(element_at(path, 2 * step + 1), 6)").alias("_to"),
        F.expr("element_at(ranks, 2 * step)").alias("_out_rank"))
    # Only the path transactions' ledger rows are deduplicated (txid is part of the key).
    on_path = s.select("txid").distinct()
    v = valid_ledger(final_table(t.read_table(spark, root, t.LEDGER).join(on_path, "txid", "left_semi"), t.LEDGER))
    blk = v.groupBy("txid").agg(F.min(F.struct("block_height", "block_time")).alias("_b"))
    deb = (v.where(lower_dir() == "input").groupBy(F.col("address").alias("_from"), "txid",
                                                     F.col("source_index").alias("_in_rank"))
           .agg(F.max("value").alias("value_in")))
    cre = (v.where(lower_dir() == "output").groupBy(F.col("address").alias("_to"), "txid",
                                                      F.col("utxo_vout").alias("_out_rank"))
           .agg(F.max("value").alias("value_out")))
    j = (s.join(blk, "txid", "left").join(deb, ["_from", "txid", "_in_rank"], "left")
          .join(cre, ["_to", "txid", "_out_rank"], "left"))
    return j.select("src", "dst", "path_id", "step", "txid", F.col("_b.block_height").alias("block_height"),
                    F.col("_b.block_time").alias("block_time"), "value_in", "value_out")


def expand_high_value(spark: SparkSession, root: str, top: int = 10, min_value=1, max_hops: int = 2) -> DataFrame:
    seeds = L.high_value_movements(valid(spark, root), min_value, top).select(addr_vid("address").alias("seed"))
    ie, oe = _edges(spark, root)
    return TR.address_k_hop(ie, oe, seeds, max_hops)
