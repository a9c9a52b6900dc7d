"""Graph projection, graph store queries, graph verification and synchronisation planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.operators import graph_build as G
from coinweave.operators import graph_checks as GC
from coinweave.operators import graph_query as Q
from coinweave.operators import importance
from coinweave.operators import ledger as L
from coinweave.operators.checks import summarize
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.plans.common import final, scalar, valid
from coinweave.plans.verify import publish_report
from coinweave.session import work_dir
from coinweave.sources import tables as t


def _store(spark, root):
    return (t.read_table(spark, root, t.G_VERTICES), t.read_table(spark, root, t.G_INPUTS),
            t.read_table(spark, root, t.G_OUTPUTS))


# ------------------------------------------------------------------ projection


def tx_vertices(spark: SparkSession, root: str) -> DataFrame:
    return G.tx_vertices(final(spark, root, t.TXS, ["txid", "hash", "block_hash", "block_height", "block_time", "transaction_month"]))


def input_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.input_edges(valid(spark, root))


def output_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.output_edges(valid(spark, root))


def rich_vertices(spark: SparkSession, root: str) -> DataFrame:
    return G.rich_vertices(valid(spark, root))


def rich_edges(spark: SparkSession, root: str) -> DataFrame:
    return G.rich_edges(final(spark, root, t.LEDGER))


def rejected_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    return G.rejected_ledger_rows(final(spark, root, t.LEDGER))


def quarantine_rejected(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the rejected ledger rows to a quarantine table; return the count per reason."""
    out_dir = out_dir or work_dir(spark, "ledger-quarantine")
    rejected_ledger_rows(spark, root).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    return (spark.read.parquet(f"{out_dir}/rejected").groupBy("reason").agg(F.count(F.lit(1)).alias("rows")))


def upsert_graph(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge the projection of the whole stored data into the graph store and write the result.

    One row per kind with rows_before, inserted, overwritten and rows_after.
    """
    out_dir = out_dir or work_dir(spark, "graph-upsert")
    sv, si, so = _store(spark, root)
    v = valid(spark, root)
    batches = [("tx_vertex", sv, tx_vertices(spark, root), ["vid"], "tx_vertices"),
               ("input_edge", si, G.input_edges(v), G.EDGE_ID, "input_edges"),
               ("output_edge", so, G.output_edges(v), G.EDGE_ID, "output_edges")]
    out = None
    for kind, store, batch, ident, name in batches:
        merged, counts = G.upsert(store, batch, ident)
        merged.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        row = counts.select(F.lit(kind).alias("kind"), "rows_before", "inserted", "overwritten", "rows_after")
        out = row if out is None else out.unionByName(row)
    return out


# ------------------------------------------------------------------ store queries


def graph_tip(spark: SparkSession, root: str) -> DataFrame:
    return Q.graph_tip(t.read_table(spark, root, t.G_VERTICES))


def graph_stats(spark: SparkSession, root: str) -> DataFrame:
    return Q.graph_stats(*_store(spark, root))


def lookup_tx(spark: SparkSession, root: str, txids=None, height=None, block_hash=None, time_range=None) -> DataFrame:
    """Vertices by property; with no filter given, the vertices at the graph tip height."""
    v = t.read_table(spark, root, t.G_VERTICES)
    if txids is None and height is None and block_hash is None and time_range is None:
        height = scalar(v.agg(F.max("block_height")))
    if txids is not None and not isinstance(txids, DataFrame):
        txids = spark.createDataFrame([(x,) for x in txids], "txid string")
    return Q.lookup_tx(v, txids, height, block_hash, time_range)


def fetch_edge_properties(spark: SparkSession, root: str) -> DataFrame:
    """Expected payment-edge identities (valid credits up to the graph tip) looked up in the store."""
    v, _, so = _store(spark, root)
    tip = scalar(v.agg(F.max("block_height")))
    keys = G.output_edges(valid(spark, root).where(F.col("block_height") <= F.lit(tip))).select(*G.EDGE_ID)
    got = so.select(*G.EDGE_ID, "utxo_txid", "utxo_vout", "value", F.lit(True).alias("_f"))
    got = G.one_per_identity(got, G.EDGE_ID, ["utxo_txid"])
    return keys.join(got, G.EDGE_ID, "left").select(
        *G.EDGE_ID, F.coalesce(F.col("_f"), F.lit(False)).alias("found"), "utxo_txid", "utxo_vout", "value")


def tx_output_neighbors(spark: SparkSession, root: str) -> DataFrame:
    v, _, so = _store(spark, root)
    return Q.tx_output_neighbors(Q.latest_month_vertices(v), so)


def tx_input_neighbors(spark: SparkSession, root: str) -> DataFrame:
    v, si, _ = _store(spark, root)
    return Q.tx_input_neighbors(Q.latest_month_vertices(v), si)


def tx_neighbourhood(spark: SparkSession, root: str) -> DataFrame:
    v, si, so = _store(spark, root)
    return Q.tx_neighbourhood(Q.latest_month_vertices(v), si, so)


def address_one_hop(spark: SparkSession, root: str) -> DataFrame:
    _, si, so = _store(spark, root)
    return Q.address_one_hop(si, so)


def block_output_addresses(spark: SparkSession, root: str) -> DataFrame:
    v, _, so = _store(spark, root)
    return Q.block_output_addresses(v, so)


def block_address_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.block_address_summary(*_store(spark, root))


def graph_tx_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.graph_tx_coverage(final(spark, root, t.TXS, ["block_height", "txid"]),
                               t.read_table(spark, root, t.G_VERTICES))


def check_bulk_load(spark: SparkSession, root: str) -> DataFrame:
    expected = L.expected_graph_counts(final(spark, root, t.TXS, ["txid", "transaction_month"]), valid(spark, root))
    return Q.check_bulk_load(expected, Q.loaded_graph_counts(*_store(spark, root)))


# ------------------------------------------------------------------ verification of one month


def _month_inputs(spark, root):
    txs = final(spark, root, t.TXS, ["txid", "hash", "block_hash", "block_height", "block_time", "transaction_month"])
    v, si, so = _store(spark, root)
    month = scalar(GC.check_month(txs, v))
    month_txs = txs.where(F.col("transaction_month") == F.lit(month)) if month is not None else txs.limit(0)
    return month, month_txs, v, si, so


def check_tx_vertices(spark: SparkSession, root: str) -> DataFrame:
    month, month_txs, v, _, _ = _month_inputs(spark, root)
    return GC.check_tx_vertices(month_txs, v)


def _edge_checks(spark: SparkSession, root: str, month_txs: DataFrame, si: DataFrame, so: DataFrame) -> DataFrame:
    # The transaction is part of a ledger row's key, so the rows of others can go before the deduplication.
    rows = t.read_table(spark, root, t.LEDGER).join(month_txs.select("txid"), "txid", "left_semi")
    vl = valid_ledger(final_table(rows.select(*t.read_table(spark, root, t.LEDGER).columns), t.LEDGER))
    return GC.check_tx_edges(month_txs, G.input_edges(vl), G.output_edges(vl), si, so)


def check_tx_edges(spark: SparkSession, root: str) -> DataFrame:
    _, month_txs, _, si, so = _month_inputs(spark, root)
    return _edge_checks(spark, root, month_txs, si, so)


def check_utxo_chains(spark: SparkSession, root: str, import_start: int = 200901, require: bool = False) -> DataFrame:
    month, _, _, si, so = _month_inputs(spark, root)
    vl = valid(spark, root)
    chains = L.utxo_spend_chains(vl if month is not None else vl.limit(0), month or 0, import_start, with_height=True)
    return GC.check_utxo_chains(chains, si, so, require)


def verify_graph_rows(spark: SparkSession, root: str, import_start: int = 200901, require: bool = False) -> DataFrame:
    month, month_txs, v, si, so = _month_inputs(spark, root)
    vl = valid(spark, root)
    chains = L.utxo_spend_chains(vl if month is not None else vl.limit(0), month or 0, import_start, with_height=True)
    return (GC.check_tx_vertices(month_txs, v)
            .unionByName(_edge_checks(spark, root, month_txs, si, so))
            .unionByName(GC.check_utxo_chains(chains, si, so, require)))


def verify_graph_month(spark: SparkSession, root: str, out_dir: str | None = None,
                       raise_on_fail: bool = False) -> DataFrame:
    """Vertices, edge multisets and spend chains of one month in one job, with a JSON report
    (PASS/FAIL/SKIP tallies); ``raise_on_fail`` turns any FAIL into a failing run."""
    out_dir = out_dir or work_dir(spark, "verify-graph")
    return publish_report(verify_graph_rows(spark, root), out_dir, raise_on_fail)


def verify_graph_summary(spark: SparkSession, root: str) -> DataFrame:
    return summarize(verify_graph_rows(spark, root))


# ------------------------------------------------------------------ synchronisation planning


def sync_status(spark: SparkSession, root: str) -> DataFrame:
    led = final(spark, root, t.BLOCKS, ["height"]).agg(F.max("height").alias("ledger_tip"))
    g = Q.graph_tip(t.read_table(spark, root, t.G_VERTICES)).select(F.col("block_height").alias("graph_tip"))
    both = led.unionByName(g, allowMissingColumns=True).agg(F.max("ledger_tip").alias("ledger_tip"),
                                                          F.max("graph_tip").alias("graph_tip"))
    lag = F.col("ledger_tip") - F.col("graph_tip")
    return both.select("ledger_tip", "graph_tip", lag.alias("lag"), (lag <= 0).alias("caught_up"))


def graph_resume_height(spark: SparkSession, root: str, explicit_start: int | None = None) -> DataFrame:
    """Explicit start; else 0 for an empty store; else tip + 1 when the tip height's
    transactions all have vertices, else the tip itself."""
    if explicit_start is not None:
        return spark.range(1).select(F.lit(explicit_start).cast("bigint").alias("resume_height"))
    v = t.read_table(spark, root, t.G_VERTICES)
    tip = scalar(v.agg(F.max("block_height")))
    if tip is None:
        return spark.range(1).select(F.lit(0).cast("bigint").alias("resume_height"))
    cov = Q.graph_tx_coverage(final(spark, root, t.TXS, ["block_height", "txid"]).where(F.col("block_height") == F.lit(tip)), v)
    done = cov.agg(F.coalesce(F.bool_and("complete"), F.lit(False)).alias("c"))
    return done.select(F.when(F.col("c"), F.lit(tip + 1)).otherwise(F.lit(tip)).cast("bigint").alias("resume_height"))


def catch_up_graph(spark: SparkSession, root: str, block_mode_below: int = 10) -> DataFrame:
    """Plan the catch-up: fewer than ``block_mode_below`` pending heights, every month by block;
    otherwise closed months as whole-month bulk loads and the tip month block by block."""
    tip = scalar(t.read_table(spark, root, t.G_VERTICES).agg(F.max("block_height")))
    nxt = 0 if tip is None else tip + 1
    pend = (valid(spark, root).where(F.col("block_height") >= F.lit(nxt))
            .groupBy("block_height").agg(F.max("address_month").alias("month")))
    per = pend.groupBy("month").agg(F.min("block_height").alias("first_height"), F.max("block_height").alias("last_height"),
                                    F.count(F.lit(1)).alias("blocks"))
    stats = pend.agg(F.count(F.lit(1)).alias("n"), F.max_by("month", "block_height").alias("m")).first()
    mode = (F.when(F.lit(stats["n"]) < block_mode_below, F.lit("block"))
             .when(F.col("month") < F.lit(stats["m"]), F.lit("month")).otherwise(F.lit("block")))
    j = per
    return j.select(F.col("month").cast("int").alias("month"), mode.alias("mode"), "first_height", "last_height", "blocks")


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (views under their names) stating what the graph
# queries above return; the tests compare each query with its statement.

GRAPH_TIP_SQL = "SELECT max(block_height) AS block_height FROM graph_tx_vertices"

GRAPH_STATS_SQL = """WITH c AS (SELECT (SELECT count(*) FROM graph_tx_vertices) AS v,
  (SELECT count(*) FROM graph_input_edges) AS i, (SELECT count(*) FROM graph_output_edges) AS o)
SELECT 'vertex' AS kind, 'tx' AS name, v AS count FROM c
UNION ALL SELECT 'edge', 'input_to_tx', i FROM c
UNION ALL SELECT 'edge', 'tx_to_output', o FROM c
UNION ALL SELECT 'total', 'vertices', v FROM c
UNION ALL SELECT 'total', 'edges', i + o FROM c"""

BLOCK_ADDRESS_SUMMARY_SQL = """WITH p AS (
  SELECT v.block_height, e.src AS address, true AS isin, false AS isout
  FROM graph_input_edges e JOIN graph_tx_vertices v ON e.dst = v.vid
  UNION ALL
  SELECT v.block_height, e.dst, false, true FROM graph_output_edges e JOIN graph_tx_vertices v ON e.src = v.vid),
a AS (SELECT block_height, address, bool_or(isin) AS isin, bool_or(isout) AS isout FROM p GROUP BY 1, 2),
s AS (SELECT block_height, count(*) FILTER (WHERE isin) AS ia, count(*) FILTER (WHERE isout) AS oa,
        count(*) FILTER (WHERE isin AND isout) AS bo, count(*) AS tu FROM a GROUP BY 1),
t AS (SELECT block_height, count(*) AS tx_count FROM graph_tx_vertices GROUP BY 1)
SELECT t.block_height, t.tx_count, coalesce(s.ia, 0) AS input_addresses, coalesce(s.oa, 0) AS output_addresses,
  coalesce(s.bo, 0) AS both, coalesce(s.tu, 0) AS total_unique
FROM t LEFT JOIN s USING (block_height)"""

ADDRESS_ONE_HOP_SQL = """SELECT i.src AS src_address, substr(i.dst, 4) AS txid, i.rank AS input_rank,
  o.dst AS output_address, o.rank AS output_rank
FROM graph_input_edges i JOIN graph_output_edges o ON i.dst = o.src"""

BLOCK_OUTPUT_ADDRESSES_SQL = """SELECT v.block_hash, v.txid, o.rank, o.dst AS output_address
FROM graph_tx_vertices v JOIN graph_output_edges o ON o.src = v.vid"""

LOOKUP_TX_SQL = """SELECT vid, txid, hash, block_hash, block_height, block_time FROM graph_tx_vertices
WHERE block_height = (SELECT max(block_height) FROM graph_tx_vertices)"""

_LATEST_MONTH_SEEDS = """WITH m AS (SELECT vid, txid, year(to_timestamp(block_time)) * 100 + month(to_timestamp(block_time)) AS mo
    FROM graph_tx_vertices),
seeds AS (SELECT vid, txid FROM m WHERE mo = (SELECT max(mo) FROM m))"""

TX_OUTPUT_NEIGHBORS_SQL = _LATEST_MONTH_SEEDS + """
SELECT o.src, o.dst, o.rank, o.utxo_vout, o.value FROM graph_output_edges o WHERE o.src IN (SELECT vid FROM seeds)"""

TX_INPUT_NEIGHBORS_SQL = _LATEST_MONTH_SEEDS + """
SELECT i.src, i.dst, i.rank, i.utxo_txid, i.utxo_vout, i.value FROM graph_input_edges i
WHERE i.dst IN (SELECT vid FROM seeds)"""

GRAPH_TX_COVERAGE_SQL = """WITH f AS (SELECT * FROM chain_txs QUALIFY row_number() OVER (PARTITION BY txid
    ORDER BY revision DESC, block_hash DESC NULLS LAST, block_height DESC NULLS LAST, block_time DESC NULLS LAST,
    block_mediantime DESC NULLS LAST, hash DESC NULLS LAST, version DESC NULLS LAST, size DESC NULLS LAST,
    vsize DESC NULLS LAST, weight DESC NULLS LAST, locktime DESC NULLS LAST, fee DESC NULLS LAST,
    hex DESC NULLS LAST) = 1),
ids AS (SELECT DISTINCT block_height AS height, txid FROM f)
SELECT height, count(*) AS expected, count(*) FILTER (WHERE 'tx:' || txid IN (SELECT vid FROM graph_tx_vertices))
  AS existing,
  count(*) - count(*) FILTER (WHERE 'tx:' || txid IN (SELECT vid FROM graph_tx_vertices)) AS missing,
  count(*) > 0 AND count(*) = count(*) FILTER (WHERE 'tx:' || txid IN (SELECT vid FROM graph_tx_vertices)) AS complete
FROM ids GROUP BY height"""


def address_importance(spark: SparkSession, root: str) -> DataFrame:
    """How much of the money moving through the graph tends to reach each address."""
    return importance.address_importance(*(t.read_table(spark, root, name).select("src", "dst", "value") for name in (t.G_INPUTS, t.G_OUTPUTS)))
