"""Block feed parsing, quarantine, normalization and unfolding on made-up feed lines."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coinweave.operators import unfold as U
from coinweave.sources import feed as FD


def block(h, bhash, txs, **extra):
    b = {"hash": bhash, "confirmations": 3, "height": h, "version": 536870912, "versionHex": "20000000",
         "merkleroot": "m" * 8, "time": 1706745598 + h, "mediantime": 1706745000, "nonce": 4294967295,
         "bits": "17034219", "difficulty": 1.5, "chainwork": "00ff", "nTx": len(txs), "strippedsize": 100,
         "size": 120, "weight": 400, "tx": txs}
    b.update(extra)
    return b


def tx(txid, vin, vout, **extra):
    t = {"txid": txid, "hash": "w" + txid, "version": 2, "size": 10, "vsize": 9, "weight": 36, "locktime": 0,
         "vin": vin, "vout": vout, "hex": "00"}
    t.update(extra)
    return t


def spk(addr=None, kind="witness_v0_keyhash"):
    d = {"hex": "0014", "type": kind}
    if addr is not None:
        d["address"] = addr
    return d


# Made up for the test: a coinbase block, a spend with amounts as strings, a truncated line,
# a line missing a nested required field, a null required field, and a refetch.
COINBASE = tx("cb", [{"coinbase": "03ab", "sequence": 4294967295}],
              [{"value": 50.000000005, "n": 0, "scriptPubKey": spk("A")},
               {"value": 0, "n": 1, "scriptPubKey": spk(None, "nulldata")}])
SPEND = tx("sp", [{"txid": "cb", "vout": 0, "scriptSig": {"asm": "", "hex": ""}, "txinwitness": ["aa"],
                   "prevout": {"generated": True, "height": 1, "value": "50.00000000", "scriptPubKey": spk("A")},
                   "sequence": 1}],
           [{"value": "49.99", "n": 0, "scriptPubKey": spk("B")}, {"value": "0.00000001", "n": 5, "scriptPubKey": spk("A")}],
           fee="0.00999999")
LINES = [
    (1, dt.datetime(2025, 1, 1, 0, 0), json.dumps(block(1, "h1", [COINBASE]))),
    (2, dt.datetime(2025, 1, 1, 1, 0), json.dumps(block(2, "h2", [SPEND], previousblockhash="h1"))[:-40]),
    (3, dt.datetime(2025, 1, 1, 2, 0), json.dumps(block(3, "h3", [tx("x", [], [{"value": 1}])]))),
    (4, dt.datetime(2025, 1, 1, 3, 0), json.dumps(block(4, None, []))),
    (5, dt.datetime(2025, 1, 1, 4, 0), json.dumps(block(2, "h2", [SPEND], previousblockhash="h1"))),
    (6, dt.datetime(2025, 1, 1, 9, 0), json.dumps(block(2, "h2", [SPEND], previousblockhash="h1"))),
    (7, dt.datetime(2025, 1, 1, 5, 0), json.dumps(block(5, "h5", [tx("y", [], [{"value": 1, "n": 0}], hex=None)]))),
]


@pytest.fixture(scope="module")
def parsed(spark):
    return FD.parse_feed(spark.createDataFrame(LINES, FD.FEED_SCHEMA))


def test_quarantine_reasons(parsed):
    q = {r.fetch_id: (r.reason, r.missing_field) for r in FD.quarantine(parsed).collect()}
    assert q == {2: ("unparsable", None), 3: ("missing_field", "vout.n"), 4: ("missing_field", "hash"),
                 7: ("missing_field", "tx.hex")}


def test_one_block_per_hash_latest_fetch(parsed):
    fb = FD.feed_blocks(parsed)
    got = {r.hash: r.fetch_id for r in fb.select("hash", "fetch_id").collect()}
    assert got == {"h1": 1, "h2": 6}


def test_normalized_header_defaults(parsed):
    h = {r.hash: r for r in U.block_headers(FD.feed_blocks(parsed)).collect()}
    assert h["h1"].target == "" and h["h1"].previousblockhash == "" and h["h2"].previousblockhash == "h1"
    assert h["h1"].block_month == 202401 and h["h2"].block_month == 202402  # 1706745599 is the last second of January, UTC
    assert h["h1"].nonce == 4294967295


def test_unfold_and_money(parsed):
    txs = U.transactions(FD.feed_blocks(parsed))
    outs = {(r.txid, r.vout_index): r for r in U.outputs(txs).collect()}
    assert outs[("cb", 0)].value == Decimal("50.00000000")      # 50.000000005 rounds half-even
    assert outs[("sp", 1)].n == 5 and outs[("sp", 1)].value == Decimal("0.00000001")
    ins = {(r.txid, r.vin_index): r for r in U.inputs(txs).collect()}
    assert ins[("cb", 0)].txinwitness == [] and ins[("cb", 0)].vin_txid is None
    assert ins[("sp", 0)].prevout_value == Decimal("50.00000000")
    fees = {r.txid: r.fee for r in txs.select("txid", "fee").collect()}
    assert fees == {"cb": None, "sp": Decimal("0.00999999")}


def test_feed_ledger_law(parsed):
    txs = U.transactions(FD.feed_blocks(parsed))
    ins, outs = U.inputs(txs), U.outputs(txs)
    led = U.address_ledger(ins, outs)
    per_tx = {r.txid: r.s for r in led.groupBy("txid").agg(F.sum("value_delta").alias("s")).collect()}
    # sum of deltas = addressed outputs minus addressed prevouts
    assert per_tx == {"cb": Decimal("50.00000000"), "sp": Decimal("49.99000001") - Decimal("50")}
    assert led.where("direction = 'input'").count() == 1


def test_text_after_the_object_is_unparsable(spark):
    # Made-up lines: a whole object, then the same followed by other text, a second object, or brackets.
    body = '{"hash": "h"}'
    rows = [(i, body + rest) for i, rest in enumerate(["", "  ", " trailing", body, "," + body, "}", "]", "} x"])] + [(8, "5"), (9, None), (10, "")]
    feed = spark.createDataFrame(rows, "fetch_id long, body string").selectExpr("fetch_id", "timestamp'2024-01-01' fetched_at", "body")
    got = {r.fetch_id: r.reason for r in FD.parse_feed(feed).collect()}
    assert got == {0: "missing_field", 1: "missing_field"} | dict.fromkeys(range(2, 11), "unparsable")


def test_text_that_a_wrapper_would_absorb_is_unparsable(spark):
    # Made-up damage: more text after the block's object.
    body = json.dumps(block(7, "aa", []))
    rows = [(1, body), (2, body + ',"x":1'), (3, body + ","), (4, f" {body} ")]
    feed = spark.createDataFrame(rows, "fetch_id long, body string").withColumn("fetched_at", F.current_timestamp())
    assert {r.fetch_id: r.reason for r in FD.parse_feed(feed).collect()} == {1: None, 2: "unparsable", 3: "unparsable", 4: None}
