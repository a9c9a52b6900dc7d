"""Graph store against the stored tables, for one month, as check rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.operators.checks import Check, check_rows, eq
from coinweave.operators.graph_build import one_per_identity
from coinweave.operators.graph_build import tx_vid

TOL = 1e-8


def check_month(final_txs: DataFrame, vertices: DataFrame) -> DataFrame:
    """One-row frame ``month``: the highest transaction month none of whose final rows lies
    above the graph tip."""
    tip = vertices.agg(F.max("block_height").alias("_tip"))
    per = final_txs.groupBy("transaction_month").agg(F.max("block_height").alias("_mh"))
    return (per.join(tip, F.col("_mh") <= F.col("_tip"))
            .agg(F.max("transaction_month").alias("month")))


def check_tx_vertices(month_txs: DataFrame, vertices: DataFrame) -> DataFrame:
    """``month_txs``: final transactions of the checked month."""
    v = vertices.select("vid", *[F.col(c).alias(f"g_{c}") for c in ("txid", "hash", "block_hash", "block_height", "block_time")],
                        F.lit(True).alias("_v"))
    j = month_txs.withColumn("vid", tx_vid("txid")).join(v, "vid", "left")
    here = F.coalesce(F.col("_v"), F.lit(False))
    checks = [Check("VERTEX_EXISTS", here, F.col("vid"), F.when(here, F.col("vid")))]
    for code, c in (("VERTEX_TXID", "txid"), ("VERTEX_HASH", "hash"), ("VERTEX_BLOCK_HASH", "block_hash"),
                    ("VERTEX_BLOCK_HEIGHT", "block_height"), ("VERTEX_BLOCK_TIME", "block_time")):
        checks.append(Check(code, eq(F.col(c), F.col(f"g_{c}")), F.col(c), F.col(f"g_{c}"), applies=here))
    rows = check_rows(j, checks, height=F.col("block_height"), txid=F.col("txid"))
    return rows.unionByName(_empty_sample(month_txs, "EMPTY_SAMPLE", "FAIL"))


def _empty_sample(month_txs: DataFrame, code: str, level: str) -> DataFrame:
    n = month_txs.agg(F.count(F.lit(1)).alias("_n"))
    return check_rows(n.where(F.col("_n") == 0),
                      [Check(code, F.lit(level == "PASS"), F.lit(">0"), F.col("_n"), fail_level=level)])


def _multiset_check(code: str, month_txs: DataFrame, expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Per transaction: multiset of edge tuples implied by the ledger vs held by the store.

    ``expected``/``actual`` carry ``txid`` plus the compared tuple columns.
    """
    cols = [c for c in expected.columns if c != "txid"]
    e = expected.groupBy("txid", *cols).agg(F.count(F.lit(1)).alias("_e"))
    a = actual.groupBy("txid", *cols).agg(F.count(F.lit(1)).alias("_a"))
    diff = (e.join(a, ["txid", *cols], "full")
            .groupBy("txid").agg(
                F.count_if(~F.coalesce(F.col("_e"), F.lit(0)).eqNullSafe(F.coalesce(F.col("_a"), F.lit(0)))).alias("_bad"),
                F.sum(F.coalesce("_e", F.lit(0))).alias("_ne"), F.sum(F.coalesce("_a", F.lit(0))).alias("_na")))
    j = month_txs.select("txid", "block_height").join(diff, "txid", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    return check_rows(j, [Check(code, z("_bad") == 0, z("_ne"), z("_na"))], height=F.col("block_height"),
                      txid=F.col("txid"))


def check_tx_edges(month_txs: DataFrame, lean_in: DataFrame, lean_out: DataFrame,
                   g_in: DataFrame, g_out: DataFrame) -> DataFrame:
    ids = month_txs.select("txid")
    r8 = lambda c: F.round(F.col(c), 8)
    tup_in = ["src", "dst", "rank", "utxo_txid", "utxo_vout"]
    exp_in = lean_in.join(ids, "txid", "left_semi").select("txid", *tup_in, r8("value").alias("value"))
    gi = g_in.withColumn("txid", F.expr("substring(dst, 4)"))
    act_in = gi.join(ids, "txid", "left_semi").select("txid", *tup_in, r8("value").alias("value"))
    tup_out = ["src", "dst", "rank", "utxo_txid", "utxo_vout"]
    lo = lean_out.withColumn("txid", F.expr("substring(src, 4)"))
    exp_out = lo.join(ids, "txid", "left_semi").select("txid", *tup_out, r8("value").alias("value"))
    go = g_out.withColumn("txid", F.expr("substring(src, 4)"))
    act_out = go.join(ids, "txid", "left_semi").select("txid", *tup_out, r8("value").alias("value"))
    return (_multiset_check("INPUT_EDGES", month_txs, exp_in, act_in, "dst")
            .unionByName(_multiset_check("OUTPUT_EDGES", month_txs, exp_out, act_out, "src")))


def check_utxo_chains(chains: DataFrame, g_in: DataFrame, g_out: DataFrame, require: bool = False) -> DataFrame:
    """``chains``: utxo_spend_chains rows plus ``height`` (the spending block).

    An input is checked once, also where the ledger holds it under two spellings or owners.
    """
    chains = one_per_identity(chains, ["spending_txid", "input_index"], ["height"])
    o = g_out.groupBy("src", "dst", "rank").agg(
        F.count(F.lit(1)).alias("_no"), F.first("utxo_txid").alias("o_utxo_txid"),
        F.first("utxo_vout").alias("o_utxo_vout"), F.first("value").alias("o_value"))
    i = g_in.groupBy("src", "dst", "rank").agg(
        F.count(F.lit(1)).alias("_ni"), F.first("txid").alias("i_txid"), F.first("input_index").alias("i_input_index"),
        F.first("utxo_txid").alias("i_utxo_txid"), F.first("utxo_vout").alias("i_utxo_vout"),
        F.first("value").alias("i_value"))
    j = (chains.join(o, (F.col("src") == F.col("prev_tx_vid")) & (F.col("dst") == F.col("address_vid"))
                     & (F.col("rank") == F.col("prev_vout")), "left").drop("src", "dst", "rank")
               .join(i, (F.col("src") == F.col("address_vid")) & (F.col("dst") == F.col("spending_tx_vid"))
                     & (F.col("rank") == F.col("input_index")), "left").drop("src", "dst", "rank"))
    out_ok = F.coalesce(F.col("_no"), F.lit(0)) == 1
    in_ok = F.coalesce(F.col("_ni"), F.lit(0)) == 1
    both = out_ok & in_ok
    near = lambda a, b: F.abs(a.cast("double") - b.cast("double")) <= F.lit(TOL)
    checks = [
        Check("OUT_EDGE_EXISTS", out_ok, F.lit(1), F.coalesce(F.col("_no"), F.lit(0))),
        Check("IN_EDGE_EXISTS", in_ok, F.lit(1), F.coalesce(F.col("_ni"), F.lit(0))),
        Check("OUT_UTXO_TXID", eq(F.col("o_utxo_txid"), F.col("prev_txid")), F.col("prev_txid"), F.col("o_utxo_txid"), applies=both),
        Check("OUT_UTXO_VOUT", eq(F.col("o_utxo_vout"), F.col("prev_vout")), F.col("prev_vout"), F.col("o_utxo_vout"), applies=both),
        Check("OUT_VALUE", near(F.col("o_value"), F.col("output_value")), F.col("output_value"), F.col("o_value"), applies=both),
        Check("IN_TXID", eq(F.col("i_txid"), F.col("spending_txid")), F.col("spending_txid"), F.col("i_txid"), applies=both),
        Check("IN_INPUT_INDEX", eq(F.col("i_input_index"), F.col("input_index")), F.col("input_index"),
              F.col("i_input_index"), applies=both),
        Check("IN_UTXO_TXID", eq(F.col("i_utxo_txid"), F.col("prev_txid")), F.col("prev_txid"), F.col("i_utxo_txid"), applies=both),
        Check("IN_UTXO_VOUT", eq(F.col("i_utxo_vout"), F.col("prev_vout")), F.col("prev_vout"), F.col("i_utxo_vout"), applies=both),
        Check("IN_VALUE", near(F.col("i_value"), F.col("input_value")), F.col("input_value"), F.col("i_value"), applies=both),
        Check("CHAIN_VALUE", near(F.col("input_value"), F.col("output_value")), F.col("output_value"),
              F.col("input_value"), applies=both),
    ]
    rows = check_rows(j, checks, height=F.col("height"), txid=F.col("spending_txid"), n=F.col("input_index"))
    n = chains.agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 0)
    none = check_rows(n, [Check("NO_CHAINS", F.lit(False), F.lit(">0"), F.col("_n"),
                                fail_level="FAIL" if require else "SKIP")])
    return rows.unionByName(none)
