"""The graph checks report each fault put into a graph that agrees with its ledger, and nothing else."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coinweave.operators import graph_build as G
from coinweave.operators import graph_checks as C
from coinweave.operators import ledger as L
from coinweave.plans.common import final, valid
from coinweave.session import checkpointed
from coinweave.sources import tables as t

FAULT = ("code", "txid", "n")


@pytest.fixture(scope="module")
def month(spark, sf001):
    """The last full month's transactions, spends with their coins, and a graph without faults."""
    rows, txs = checkpointed(valid(spark, sf001)), final(spark, sf001, t.TXS)
    last = txs.agg(F.max("transaction_month")).first()[0]
    txs = checkpointed(txs.where(F.col("transaction_month") == last))
    chains = checkpointed(L.utxo_spend_chains(rows, last, with_height=True))
    assert not chains.isEmpty()
    return txs, chains, *(checkpointed(df) for df in (G.tx_vertices(txs), G.input_edges(rows), G.output_edges(rows)))


def failed(checks):
    return {tuple(r[c] for c in FAULT) for r in checks.where("level = 'FAIL'").collect()}


def test_vertices(month):
    txs, _, vertices, _, _ = month
    assert failed(C.check_tx_vertices(txs, vertices)) == set()
    gone, wrong = (r.txid for r in vertices.orderBy("vid").limit(2).collect())
    faulty = vertices.where(F.col("txid") != gone).withColumn("block_time", F.col("block_time") + (F.col("txid") == wrong).cast("long"))
    assert failed(C.check_tx_vertices(txs, faulty)) == {("VERTEX_EXISTS", gone, None), ("VERTEX_BLOCK_TIME", wrong, None)}
    assert failed(C.check_tx_vertices(txs.limit(0), vertices)) == {("EMPTY_SAMPLE", None, None)}


def test_edges(month):
    txs, _, _, spends, payments = month
    implied = spends, payments
    assert failed(C.check_tx_edges(txs, *implied, spends, payments)) == set()
    a, b = (r for r in spends.join(txs, "txid", "left_semi").dropDuplicates(["txid"]).orderBy("txid").limit(2).collect())
    c = payments.join(txs.select(F.concat(F.lit("tx:"), "txid").alias("src")), "src", "left_semi").orderBy("src", "rank").first()
    is_a = (F.col("dst") == a.dst) & (F.col("rank") == a["rank"])
    faulty = spends.where(~is_a).unionByName(spends.where((F.col("dst") == b.dst) & (F.col("rank") == b["rank"])))  # one gone, one twice
    moved = payments.withColumn("rank", F.col("rank") + F.when((F.col("src") == c.src) & (F.col("rank") == c["rank"]), 1000).otherwise(0))
    assert failed(C.check_tx_edges(txs, *implied, faulty, moved)) == {
        ("INPUT_EDGES", a.txid, None), ("INPUT_EDGES", b.txid, None), ("OUTPUT_EDGES", c.src[3:], None)}


def test_spend_chains(month):
    _, chains, _, spends, payments = month
    before = failed(C.check_utxo_chains(chains, spends, payments))
    one = chains.where("input_value = output_value").orderBy("spending_txid", "input_index").first()
    at = (one.spending_txid, one.input_index)
    made = (F.col("src") == one.prev_tx_vid) & (F.col("rank") == one.prev_vout)
    used = (F.col("dst") == one.spending_tx_vid) & (F.col("rank") == one.input_index)
    assert failed(C.check_utxo_chains(chains, spends, payments.where(~made))) - before == {("OUT_EDGE_EXISTS", *at)}
    assert failed(C.check_utxo_chains(chains, spends.where(~used), payments)) - before == {("IN_EDGE_EXISTS", *at)}
    dearer = spends.withColumn("value", F.col("value") + F.when(used, 1).otherwise(0))
    assert failed(C.check_utxo_chains(chains, dearer, payments)) - before == {("IN_VALUE", *at)}
    assert [r.code for r in C.check_utxo_chains(chains.limit(0), spends, payments, require=True).collect()] == ["NO_CHAINS"]
