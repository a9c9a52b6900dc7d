"""Statements, counterparties, funding, audits, fee rates and traces against plain computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from coinweave.operators import accounts as A
from coinweave.operators import audit, tracing
from coinweave.plans import accounts as P
from coinweave.plans import ledger
from coinweave.plans.common import final, valid
from coinweave.sources import tables as t

ZERO = Decimal(0)


def ledger_rows(spark, sf001):
    return [r.asDict() | {"credit": r.direction.lower() == "output"} for r in valid(spark, sf001).collect()]


def test_balance_history(spark, sf001):
    rows = ledger_rows(spark, sf001)
    expected, groups = {}, defaultdict(list)
    for r in rows:
        groups[r["address"], r["block_height"]].append(r)
    balance = defaultdict(lambda: ZERO)
    for (address, height), own in sorted(groups.items()):
        balance[address] += sum(r["value_delta"] for r in own)
        expected[address, height] = (max(r["block_time"] for r in own), sum((r["value"] for r in own if r["credit"]), ZERO),
                                     sum((r["value"] for r in own if not r["credit"]), ZERO), len({r["txid"] for r in own}), balance[address])
    got = P.balance_history(spark, sf001)
    found = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert found == expected
    assert {r.address: r.balance for r in ledger.address_balance(spark, sf001).collect()} == dict(balance)
    some = [a for a, _ in list(expected)[::50]]
    assert {(r[0], r[1]): tuple(r[2:]) for r in P.balance_history(spark, sf001, some).collect()} == {k: v for k, v in expected.items() if k[0] in some}


def test_a_busy_address_is_summed_in_slices(spark):
    rows = spark.range(5000).select(F.lit("hot").alias("address"), F.lit("output").alias("direction"), F.col("id").alias("txid"), F.col("id").alias("block_height"),
                                    F.col("id").alias("block_time"), F.lit(Decimal("0.10000001")).alias("value"), F.lit(Decimal("0.10000001")).alias("value_delta"))
    got = A.balance_history(rows)
    assert {r.block_height: r.balance for r in got.collect()} == {i: Decimal("0.10000001") * (i + 1) for i in range(5000)}
    windows = [line for line in got._jdf.queryExecution().analyzed().toString().splitlines() if "Window" in line and "_slice" in line and "sum(_delta" in line]
    assert windows and all("address#" in w.split("], [")[1] and "_slice" in w.split("], [")[1] for w in windows)


def test_counterparties_and_first_funding(spark, sf001):
    rows = [r for r in ledger_rows(spark, sf001) if r["address"] and r["txid"]]
    by_tx = defaultdict(list)
    for r in rows:
        by_tx[r["txid"]].append(r)
    given = [a for a, _ in Counter(r["address"] for r in rows).most_common(4)]
    expected = {}
    for a in given:
        for own in by_tx.values():
            for credit, relation in ((True, "paid"), (False, "paid_by")):
                if any(r["address"] == a and r["credit"] != credit for r in own):
                    for r in own:
                        if r["address"] != a and r["credit"] == credit:
                            e = expected.setdefault((a, r["address"], relation), [set(), ZERO, []])
                            e[0].add(r["txid"])
                            e[1] += r["value"]
                            e[2].append(r["block_height"])
    found = {tuple(r)[:3]: tuple(r)[3:] for r in P.address_counterparties(spark, sf001, given).collect()}
    assert found == {k: (len(txs), value, min(h), max(h)) for k, (txs, value, h) in expected.items()}
    every = sorted({r["address"] for r in rows})
    swapped = {tuple(r)[:3]: r.txs for r in P.address_counterparties(spark, sf001, every).collect()}
    assert all(swapped[b, a, "paid_by" if rel == "paid" else "paid"] == n for (a, b, rel), n in swapped.items())

    first = {}
    for r in rows:
        if r["credit"]:
            first.setdefault(r["address"], []).append(r)
    for address, own in first.items():
        at = min(own, key=lambda r: (r["block_height"], r["txid"], r["source_index"]))
        payers = sorted((r["source_index"], r["address"]) for r in by_tx[at["txid"]] if not r["credit"])
        first[address] = (at["txid"], at["block_height"], at["block_hash"], at["block_time"], sum(r["value"] for r in own if r["txid"] == at["txid"]),
                          payers[0][1] if payers else None, len({a for _, a in payers}))
    assert {r.address: tuple(r)[1:] for r in P.address_first_funding(spark, sf001).collect()} == first


def test_each_fault_is_found_once(spark):
    # A made-up chain: m mints 5 coins, a spends 0, b spends 1 and so on; each later spend has one fault.
    outputs = [("m", i, 1, Decimal(10), f"a{i}") for i in range(5)] + [(x, 0, 2, Decimal(9), "z") for x in "abcdefg"] + [("late", 0, 9, Decimal(1), "")]
    spends = [("a", 0, 2, None, "m", 0, Decimal(10), "a0"), ("b", 0, 2, None, "m", 1, Decimal(10), "A1"), ("c", 0, 2, None, "m", 2, Decimal(11), "a2"),
              ("d", 0, 2, None, "m", 3, Decimal(10), "a3"), ("e", 0, 2, None, "m", 3, Decimal(10), "a3"), ("f", 0, 2, None, "m", 99, Decimal(10), "a9"),
              ("g", 0, 2, None, "late", 0, Decimal(10), None), ("m", 0, 1, "aa", None, None, None, None), ("h", 0, 2, None, "m", 4, None, "a4")]
    txs = [(x, 2, Decimal(1)) for x in "abdefg"] + [("c", 2, Decimal(1)), ("m", 1, None), ("h", 2, None)]
    o = spark.createDataFrame(outputs, "txid string, vout_index long, block_height long, value decimal(20,8), scriptPubKey_address string")
    i = spark.createDataFrame(spends, "txid string, vin_index long, block_height long, coinbase string, vin_txid string, vin_vout long, "
                                      "prevout_value decimal(20,8), prevout_scriptPubKey_address string")
    x = spark.createDataFrame(txs, "txid string, block_height long, fee decimal(20,8)")
    got = {(r.code, r.txid, r.vin_index): r.difference for r in audit.spend_findings(i, o).unionByName(audit.fee_findings(x, i, o)).collect()}
    assert got == {("ADDRESS", "b", 0): None, ("VALUE", "c", 0): Decimal(1), ("FEE", "c", None): Decimal(-1), ("DOUBLE_SPEND", "d", 0): None,
                   ("DOUBLE_SPEND", "e", 0): None, ("COIN_MISSING", "f", 0): None, ("SPENT_EARLY", "g", 0): None, ("VALUE", "g", 0): Decimal(9),
                   ("VALUE", "h", 0): None, ("FEE", "h", None): None}


def test_fee_rates(spark, sf001):
    days = defaultdict(list)
    for r in final(spark, sf001, t.TXS).collect():
        if r.fee is not None and r.vsize > 0:
            days[r.transaction_date].append((int(r.fee * 10**8) / r.vsize, r.fee, r.vsize))
    expected = {}
    for day, rows in days.items():
        rates = sorted(r[0] for r in rows)
        expected[day] = (len(rows), sum(r[1] for r in rows), sum(r[2] for r in rows), *(rates[-(-len(rates) * p // 100) - 1] for p in (10, 50, 90)))
    assert {r[0]: tuple(r)[1:] for r in P.fee_rates(spark, sf001).collect()} == expected


def test_value_is_shared_in_proportion_over_any_number_of_hops(spark):
    rng = random.Random(8)
    outputs, inputs, free, share = [], [], [], {}
    given = {"t3", "t10", "t40"}
    for n in range(60):  # each made-up transaction spends up to three free coins
        txid, spent = f"t{n}", [free.pop(rng.randrange(len(free))) for _ in range(min(len(free), rng.randrange(1, 4)))]
        inputs += [(txid, c[0], c[1], c[2]) for c in spent] or [(txid, None, None, None)]
        total = sum(c[2] for c in spent)
        share[txid] = 1.0 if txid in given else float(sum(share[c[0]] * float(c[2]) for c in spent)) / float(total) if total else 0.0
        made = [(txid, k, Decimal(rng.randrange(0, 50)), rng.choice(["a", "b", "c", None])) for k in range(rng.randrange(1, 4))]
        outputs += made
        free += made
    inputs.append(("t5", "unknown", 0, Decimal(0)))
    held = defaultdict(lambda: [0.0, 0])
    for txid, _, value, address in free:
        if share[txid] * float(value) >= 5e-9:
            held[address or ""][0] += share[txid] * float(value)
            held[address or ""][1] += 1
    i = spark.createDataFrame(inputs, "txid string, vin_txid string, vin_vout long, prevout_value decimal(20,8)")
    o = spark.createDataFrame(outputs, "txid string, vout_index long, value decimal(20,8), scriptPubKey_address string")
    shares = tracing.transaction_shares(spark.createDataFrame([(x,) for x in given], "txid string"), i, o)
    found = {r.address: (r.amount, r.coins) for r in tracing.value_held(shares, i, o).collect()}
    assert {a: (round(x, 9), n) for a, (x, n) in found.items()} == {a: (round(x, 9), n) for a, (x, n) in held.items()}


def test_holdings_by_month(spark, sf001):
    rows = ledger_rows(spark, sf001)
    expected = {}
    for month in {r["address_month"] for r in rows}:
        balance = defaultdict(lambda: ZERO)
        for r in rows:
            if r["address_month"] <= month:
                balance[r["address"]] += r["value_delta"]
        for b in balance.values():
            if b > 0:
                n, total = expected.get((month, b.adjusted()), (0, ZERO))
                expected[month, b.adjusted()] = (n + 1, total + b)
    assert {(r.month, r.band): (r.holders, r.balance) for r in P.holdings_by_month(spark, sf001).collect()} == expected


def test_wallet_flows(spark, sf001, tmp_path):
    rows = [r for r in ledger_rows(spark, sf001) if r["address"] and r["txid"]]
    wallet = {r["address"]: r["address"] for r in rows}
    spenders = defaultdict(set)
    for r in rows:
        if not r["credit"]:
            spenders[r["txid"]].add(r["address"])
    changed = True
    while changed:
        changed = False
        for own in spenders.values():
            least = min(wallet[a] for a in own)
            for a in own:
                changed |= wallet[a] != least
                wallet[a] = least
    expected = defaultdict(lambda: [set(), ZERO])
    for r in rows:
        if r["credit"]:
            payer = wallet[min(spenders[r["txid"]])] if spenders.get(r["txid"]) else ""
            flow = expected[payer, wallet[r["address"]]]
            flow[0].add(r["txid"])
            flow[1] += r["value"]
    got = {(r.payer, r.payee): (r.txs, r.value) for r in P.wallet_flows(spark, sf001, str(tmp_path)).collect()}
    assert got == {k: (len(txs), value) for k, (txs, value) in expected.items()}
    assert {r.address: r.wallet for r in spark.read.parquet(f"{tmp_path}/wallets").collect()} == wallet
