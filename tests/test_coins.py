"""Lookups in the prepared coin store against plain computations over the whole ledger."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from coinweave.plans import coins, ledger
from coinweave.plans.common import valid
from coinweave.sources import tables as t


def all_coins(rows):
    made, spent = defaultdict(list), defaultdict(list)
    for r in rows:
        coin = (r.address, r.utxo_txid, r.utxo_vout)
        if r.direction.lower() == "output":
            made[coin].append((r.revision, -r.block_height, r.value))
        else:
            spent[coin].append((r.block_height, r.txid))
    return {c: (max(v)[2], -max(v)[1], *(min(spent[c])[::-1] if c in spent else (None, None))) for c, v in made.items()}


def found(df):
    rows = [tuple(r) for r in df.collect()]
    assert len({r[:3] for r in rows}) == len(rows)
    return {r[:3]: r[3:] for r in rows}


def files_read(df):
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numFiles").value()


def test_lookups_equal_a_full_computation(spark, sf001, tmp_path):
    expected = all_coins(valid(spark, sf001).collect())
    rows = t.read_table(spark, sf001, t.LEDGER)
    store = coins.CoinStore(spark, str(tmp_path / "store"))
    # The newest rows come later, and some of the old ones again.
    newer = F.col("block_height") % 3 == 0
    store.add(rows.where(~newer))
    store.add(rows.where(newer | (F.col("block_height") % 5 == 0)))

    addresses = sorted({c[0] for c in expected})[::40]
    by_address = found(store.coins(addresses))
    assert by_address == {c: v for c, v in expected.items() if c[0] in addresses}
    unspent = {(r.address, r.utxo_txid, r.utxo_vout) for r in ledger.unspent_outputs(spark, sf001).collect() if r.address in addresses}
    assert {c for c, v in by_address.items() if v[2] is None} == unspent

    txids = sorted({v[2] for v in expected.values() if v[2]})[::60] + ["no such transaction"]
    by_txid = {c: v for c, v in expected.items() if c[1] in txids or v[2] in txids}
    assert by_txid and found(store.coins(txids=txids)) == by_txid
    assert found(store.coins(addresses, txids)) == by_address | by_txid
    assert found(store.coins()) == {}


def test_a_lookup_reads_few_files(spark, sf001, tmp_path):
    store = coins.CoinStore(spark, str(tmp_path / "store"))
    store.add(t.read_table(spark, sf001, t.LEDGER), parts=40)
    row = t.read_table(spark, sf001, t.LEDGER).first()
    everything = files_read(store.files.read("rows").select("about"))
    for name in (row.address, row.txid):
        names = spark.createDataFrame([(name,)], "about string")
        part = names.select(coins._part("about", 40)).first()[0]
        assert files_read(store.files.read("rows", months=("part", [part])).where(F.col("about") == name)) * 10 <= everything
        plan = store.about(names)._jdf.queryExecution().optimizedPlan().toString()
        assert "part#" in plan and store.about(names).count() > 0


def test_a_revision_that_moves_a_coin(spark, tmp_path):
    # Made up: the second revision of a spend names another coin of the same address.
    base = {"hash": "h", "block_hash": "b", "block_time": 1, "value": 1}
    made = [("a", "output", f"t{i}", i, f"t{i}", 0, 0, 0) for i in (1, 2)]
    spends = [("a", "input", "t3", 3, "t1", 0, 0, 0), ("a", "input", "t3", 3, "t2", 0, 0, 1), ("a", "other", "t4", 4, "t1", 0, 0, 1)]
    names = ["address", "direction", "txid", "block_height", "utxo_txid", "utxo_vout", "source_index", "revision"]
    order = [c.split()[0] for c in coins.STORED.split(", ")]
    store = coins.CoinStore(spark, str(tmp_path / "store"))
    empty = spark.createDataFrame([], coins.STORED)
    store.add(empty)
    assert store.coins(["a"], ["t1"]).count() == 0
    for part in (made + spends[:1], spends[1:], spends[:1]):
        store.add(spark.createDataFrame([dict(zip(names, r)) | base for r in part], "address string, direction string, txid string, hash string, "
                  "block_hash string, block_height long, block_time long, utxo_txid string, utxo_vout long, source_index long, value long, revision long")
                  .withColumn("value", F.col("value").cast("decimal(20,8)")).select(*order))
    for given in ({"addresses": ["a"]}, {"txids": ["t1", "t2"]}):
        assert {(r.utxo_txid, r.spent_txid, r.spent_height) for r in store.coins(**given).collect()} == {("t1", None, None), ("t2", "t3", 3)}
    assert [r.utxo_txid for r in store.coins(txids=["t3"]).collect()] == ["t2"]
