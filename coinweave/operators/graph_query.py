"""Graph lookups, one-step expansions and per-block graph summaries.

Edges are narrow tables keyed by ``(src, dst, rank)``; every expansion is an equi-join on a
vertex id. A transaction's in- and out-degree is bounded by the block size, so joins keyed by
a transaction vertex are skew-free; joins keyed by a (possibly hot) address rely on adaptive
skew-join splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.functions.exprs import utc_month
from coinweave.operators.graph_build import strip_vid


def graph_tip(vertices: DataFrame) -> DataFrame:
    return vertices.agg(F.max("block_height").alias("block_height"))


def graph_stats(vertices: DataFrame, in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Rows per vertex and edge type, then totals (address endpoints are not vertices here)."""
    def tally(df, kind, name):
        return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), "count")
    base = (tally(vertices, "vertex", "tx").unionByName(tally(in_edges, "edge", "input_to_tx"))
            .unionByName(tally(out_edges, "edge", "tx_to_output")))
    totals = base.agg(
        F.sum(F.when(F.col("kind") == "vertex", F.col("count"))).alias("v"),
        F.sum(F.when(F.col("kind") == "edge", F.col("count"))).alias("e"))
    totals = totals.select(F.inline(F.array(
        F.struct(F.lit("total").alias("kind"), F.lit("vertices").alias("name"), F.col("v").cast("bigint").alias("count")),
        F.struct(F.lit("total").alias("kind"), F.lit("edges").alias("name"), F.col("e").cast("bigint").alias("count")))))
    return base.unionByName(totals)


def lookup_tx(vertices: DataFrame, txids: DataFrame | None = None, height=None, block_hash=None,
              time_range=None) -> DataFrame:
    """Vertices satisfying every given filter; ``txids`` is a DataFrame with a ``txid`` column."""
    v = vertices.select("vid", "txid", "hash", "block_hash", "block_height", "block_time")
    if height is not None:
        v = v.where(F.col("block_height") == height)
    if block_hash is not None:
        v = v.where(F.col("block_hash") == block_hash)
    if time_range is not None:
        v = v.where(F.col("block_time").between(*time_range))
    if txids is not None:
        v = v.join(txids.select("txid").distinct(), "txid", "left_semi")
    return v.select("vid", "txid", "hash", "block_hash", "block_height", "block_time")


def latest_month_vertices(vertices: DataFrame) -> DataFrame:
    """Vertices whose block time falls in the latest UTC month present."""
    m = vertices.select(utc_month("block_time").alias("_m"), "vid", "txid")
    latest = m.agg(F.max("_m").alias("_m"))
    return m.join(latest, "_m", "left_semi").select("vid", "txid")


def tx_output_neighbors(seeds: DataFrame, out_edges: DataFrame) -> DataFrame:
    return (out_edges.join(seeds.select(F.col("vid").alias("src")), "src", "left_semi")
            .select("src", "dst", "rank", "utxo_vout", "value"))


def tx_input_neighbors(seeds: DataFrame, in_edges: DataFrame) -> DataFrame:
    return (in_edges.join(seeds.select(F.col("vid").alias("dst")), "dst", "left_semi")
            .select("src", "dst", "rank", "utxo_txid", "utxo_vout", "value"))


def tx_neighbourhood(seeds: DataFrame, in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    s = seeds.select("vid", "txid")
    ins = (tx_input_neighbors(s, in_edges).join(s, F.col("dst") == F.col("vid"))
           .select("txid", F.lit("input").alias("side"), F.col("src").alias("address"), "rank", "value"))
    outs = (tx_output_neighbors(s, out_edges).join(s, F.col("src") == F.col("vid"))
            .select("txid", F.lit("output").alias("side"), F.col("dst").alias("address"), "rank", "value"))
    return ins.unionByName(outs)


def address_one_hop(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Every (spend edge a -> t, payment edge t -> b) pair through the same transaction t.

    Joined on the transaction vertex: the pairs of one transaction are its inputs times its
    outputs, bounded by the transaction's size, never by an address's activity.
    """
    i = in_edges.select(F.col("src").alias("src_address"), F.col("dst").alias("t"), F.col("rank").alias("input_rank"))
    o = out_edges.select(F.col("src").alias("t"), F.col("dst").alias("output_address"), F.col("rank").alias("output_rank"))
    return (i.join(o, "t").select("src_address", strip_vid("t", "tx:").alias("txid"), "input_rank",
                                  "output_address", "output_rank"))


def block_output_addresses(vertices: DataFrame, out_edges: DataFrame) -> DataFrame:
    v = vertices.select("block_hash", F.col("vid").alias("src"), "txid")
    return v.join(out_edges.select("src", "rank", F.col("dst").alias("output_address")), "src").select(
        "block_hash", "txid", "rank", "output_address")


def block_address_summary(vertices: DataFrame, in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Per height of the vertex table: input/output address set sizes, overlap and union.

    One pass: (height, address) pairs from both edge types, flagged per side, then counted.
    """
    v = vertices.select("vid", "block_height")
    ins = in_edges.select(F.col("dst").alias("vid"), F.col("src").alias("address"), F.lit(True).alias("_in"),
                          F.lit(False).alias("_out"))
    outs = out_edges.select(F.col("src").alias("vid"), F.col("dst").alias("address"), F.lit(False).alias("_in"),
                            F.lit(True).alias("_out"))
    pairs = (ins.unionByName(outs).join(v, "vid").groupBy("block_height", "address")
             .agg(F.bool_or("_in").alias("_in"), F.bool_or("_out").alias("_out")))
    sides = pairs.groupBy("block_height").agg(
        F.count_if("_in").alias("input_addresses"), F.count_if("_out").alias("output_addresses"),
        F.count_if(F.col("_in") & F.col("_out")).alias("both"), F.count(F.lit(1)).alias("total_unique"))
    txc = v.groupBy("block_height").agg(F.count(F.lit(1)).alias("tx_count"))
    j = txc.join(sides, "block_height", "left")
    return j.select("block_height", "tx_count",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("input_addresses", "output_addresses", "both", "total_unique")])


def graph_tx_coverage(final_txs: DataFrame, vertices: DataFrame) -> DataFrame:
    ids = final_txs.select(F.col("block_height").alias("height"), "txid").distinct()
    have = vertices.select(strip_vid("vid", "tx:").alias("txid"), F.lit(True).alias("_v")).distinct()
    per = ids.join(have, "txid", "left").groupBy("height").agg(
        F.count(F.lit(1)).alias("expected"), F.count_if(F.col("_v").isNotNull()).alias("existing"))
    return per.select("height", "expected", "existing", (F.col("expected") - F.col("existing")).alias("missing"),
                      ((F.col("expected") > 0) & (F.col("expected") == F.col("existing"))).alias("complete"))


def loaded_graph_counts(vertices: DataFrame, in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """Per UTC month of the vertex's block time: vertices, and edges attached to a vertex of it."""
    v = vertices.select("vid", utc_month("block_time").alias("month"))
    vc = v.groupBy("month").agg(F.count(F.lit(1)).alias("loaded_tx"))
    ic = (in_edges.select(F.col("dst").alias("vid")).join(v, "vid").groupBy("month")
          .agg(F.count(F.lit(1)).alias("loaded_inputs")))
    oc = (out_edges.select(F.col("src").alias("vid")).join(v, "vid").groupBy("month")
          .agg(F.count(F.lit(1)).alias("loaded_outputs")))
    return vc.join(ic, "month", "full").join(oc, "month", "full")


def check_bulk_load(expected: DataFrame, loaded: DataFrame) -> DataFrame:
    j = expected.join(loaded, "month", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    out = j.select("month", z("tx_count").alias("expected_tx"), z("loaded_tx").alias("loaded_tx"),
                   z("input_count").alias("expected_inputs"), z("loaded_inputs").alias("loaded_inputs"),
                   z("output_count").alias("expected_outputs"), z("loaded_outputs").alias("loaded_outputs"))
    return out.withColumn("accepted", (F.col("expected_tx") == F.col("loaded_tx"))
                          & (F.col("expected_inputs") == F.col("loaded_inputs"))
                          & (F.col("expected_outputs") == F.col("loaded_outputs")) & (F.col("expected_tx") > 0))
