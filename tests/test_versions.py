"""Final rows: laws of the revision rule and equality of narrowed and full deduplication."""

from __future__ import annotations

import pytest

from coinweave.operators.versions import final_table
from coinweave.sources import tables as t

NARROW = {
    t.TXS: [["txid", "block_height"], ["block_hash"], ["txid", "hash", "fee", "transaction_month"]],
    t.OUTPUTS: [["block_height", "value"], ["scriptPubKey_address", "n"]],
    t.INPUTS: [["block_height", "prevout_value"]],
    t.LEDGER: [["block_height"], ["address_month", "value_delta"]],
    t.BLOCKS: [["height", "hash", "nTx"], ["height", "block_month"]],
}


@pytest.mark.parametrize("table", list(NARROW))
def test_narrow_final_rows_equal_full(spark, odd, table):
    raw = t.read_table(spark, odd, table)
    full = final_table(raw, table)
    keys = t.TABLE_KEYS[table]
    for cols in NARROW[table]:
        want = sorted(map(tuple, full.select(*keys, *cols).collect()), key=repr)
        got = sorted(map(tuple, final_table(raw, table, cols).select(*keys, *cols).collect()), key=repr)
        assert got == want, (table, cols)


@pytest.mark.parametrize("table", [t.TXS, t.LEDGER])
def test_rule_is_idempotent_and_ignores_copies(spark, odd, table):
    raw = t.read_table(spark, odd, table)
    once = final_table(raw, table)
    twice = final_table(once, table)
    copies = final_table(raw.unionByName(raw), table)
    a = sorted(map(tuple, once.collect()), key=repr)
    assert a == sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, copies.collect()), key=repr)
