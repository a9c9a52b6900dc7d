"""Ledger rules on a small hand-built chain, including replays, revisions and corrupt rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinweave.operators import graph_build as G
from coinweave.operators import ledger as L
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.sources.tables import LEDGER

COLS = ("address string, direction string, txid string, hash string, block_hash string, block_height bigint, "
        "block_time bigint, utxo_txid string, utxo_vout bigint, source_index bigint, value decimal(20,8), "
        "value_delta decimal(20,8), revision bigint, address_month int")


def row(addr, d, txid, h, utxo, vout, idx, value, rev=0, month=202401):
    v = Decimal(value)
    return (addr, d, txid, txid, f"b{h}", h, 1706745000 + h, utxo, vout, idx, v, v if d.lower() == "output" else -v,
            rev, month)


def chain():
    # Made up for the test: prevA pays A, prevB pays E and B, T spends A and B paying C and D,
    # U spends T:0 paying F twice (parallel edges) and C (change).
    return [
        row("A", "output", "prevA", 1, "prevA", 0, 0, "1"),
        row("E", "output", "prevB", 2, "prevB", 0, 0, "0.5"),
        row("B", "output", "prevB", 2, "prevB", 1, 1, "2"),
        row("M", "output", "c3", 3, "c3", 0, 0, "3.01", month=202402),
        row("A", "input", "T", 3, "prevA", 0, 0, "1", month=202402),
        row("B", "input", "T", 3, "prevB", 1, 1, "2", month=202402),
        row("C", "output", "T", 3, "T", 0, 0, "2.5", month=202402),
        row("D", "output", "T", 3, "T", 1, 1, "0.49", month=202402),
        row("M", "output", "c4", 4, "c4", 0, 0, "3.1", month=202406),
        row("C", "input", "U", 4, "T", 0, 0, "2.5", month=202406),
        row("F", "output", "U", 4, "U", 0, 0, "1.2", month=202406),
        row("F", "output", "U", 4, "U", 1, 1, "0.00000001", month=202406),
        row("C", "output", "U", 4, "U", 2, 2, "1.19999999", month=202406),
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(chain(), COLS)


def balances(df):
    v = valid_ledger(final_table(df, LEDGER))
    return {r.address: r.balance for r in L.address_balance(v).collect()}


def test_balances_and_utxos(ledger):
    b = balances(ledger)
    assert b == {"A": 0, "B": 0, "C": Decimal("1.19999999"), "D": Decimal("0.49"), "E": Decimal("0.5"),
                 "F": Decimal("1.20000001"), "M": Decimal("6.11")}
    v = valid_ledger(final_table(ledger, LEDGER))
    utxo = {(r.utxo_txid, r.utxo_vout) for r in L.unspent_outputs(v).collect()}
    assert utxo == {("prevB", 0), ("c3", 0), ("T", 1), ("c4", 0), ("U", 0), ("U", 1), ("U", 2)}


def test_balance_equals_unspent_value(ledger):
    v = valid_ledger(final_table(ledger, LEDGER))
    u = L.unspent_outputs(v).groupBy("address").agg(F.sum("value").alias("u"))
    got = {r.address: r.u for r in u.collect()}
    for a, bal in balances(ledger).items():
        assert got.get(a, 0) == bal


def test_replay_and_revision(spark, ledger):
    replay = ledger.unionByName(ledger.where(F.col("block_height") == 3))
    assert balances(replay) == balances(ledger)
    # A re-ingested copy with revision 1 and a changed value wins over revision 0.
    changed = spark.createDataFrame([row("F", "output", "U", 4, "U", 0, 0, "1.3", rev=1, month=202406)], COLS)
    b = balances(ledger.unionByName(changed))
    assert b["F"] == Decimal("1.30000001")


def test_tie_on_revision_keeps_greatest_remaining_columns(spark):
    a = row("Z", "output", "t1", 9, "t1", 0, 0, "1")
    b = row("Z", "output", "t1", 9, "t1", 0, 0, "2")
    df = spark.createDataFrame([a, b, a], COLS)
    (only,) = final_table(df, LEDGER).collect()
    assert only.value == Decimal("2")


def test_rejected_rows_and_case(spark, ledger):
    # Made up for the test: corrupt rows of the kinds a graph projection must skip.
    bad = spark.createDataFrame([
        row("", "output", "x1", 5, "x1", 0, 0, "1"),
        row("Q", "output", "", 5, "", 0, 1, "1"),
        row("Q", " input", "x2", 5, "x0", 0, 0, "1"),
        row("Q", "other", "x3", 5, "x0", 0, 0, "1"),
        row("Q", "OUTPUT", "x4", 5, "x4", 0, 0, "4"),
    ], COLS)
    df = ledger.unionByName(bad)
    rej = {(r.txid, r.reason) for r in G.rejected_ledger_rows(final_table(df, LEDGER)).collect()}
    assert rej == {("x1", "empty_address"), ("", "empty_txid"), ("x2", "unknown_direction"), ("x3", "unknown_direction")}
    assert balances(df)["Q"] == Decimal("5")  # '' txid row is valid for balances; OUTPUT counts


def test_lean_graph_counts(ledger):
    v = valid_ledger(final_table(ledger, LEDGER))
    assert G.input_edges(v).count() == 3
    outs = G.output_edges(v)
    assert outs.count() == 10
    assert outs.where((F.col("src") == "tx:U") & (F.col("dst") == "addr:F")).count() == 2


def test_new_address_activity(ledger):
    v = valid_ledger(final_table(ledger, LEDGER))
    rows = {(r.block_height, r.address): r for r in L.new_address_activity(v).collect()}
    assert rows[(4, "C")].is_new is False and rows[(3, "C")].is_new is True
    assert rows[(4, "C")].received == Decimal("1.19999999") and rows[(4, "C")].spent == Decimal("2.5")
