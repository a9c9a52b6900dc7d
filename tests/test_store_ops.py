"""Graph upserts, month-range validation and failing verification runs."""

from __future__ import annotations

import tempfile

import pytest

from coinweave.operators import graph_build as G
from coinweave.plans import graph, ledger
from coinweave.sources import tables as t


def test_upsert_replay_changes_nothing(spark, sf001):
    store = t.read_table(spark, sf001, t.G_OUTPUTS)
    batch = graph.output_edges(spark, sf001).drop("month")
    merged, counts = G.upsert(store, batch, G.EDGE_ID)
    merged = merged.cache()
    first = counts.first()
    assert first.rows_after == first.rows_before + first.inserted
    again, counts2 = G.upsert(merged, batch, G.EDGE_ID)
    second = counts2.first()
    assert second.inserted == 0 and second.rows_after == first.rows_after
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, merged.collect()), key=repr)


@pytest.mark.parametrize("lo,hi", [(202413, 202501), (202406, 202401), (202400, 202401)])
def test_invalid_month_range_is_an_error(spark, sf001, lo, hi):
    with pytest.raises(ValueError):
        ledger.scan_table_final(spark, sf001, lo, hi)


def test_scan_reads_only_requested_months(spark, sf001):
    df = ledger.scan_table_final(spark, sf001, 202401, 202406)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "transaction_month" in plan and ">= 202401" in plan
    months = {r[0] for r in df.select("transaction_month").distinct().collect()}
    assert months <= set(range(202401, 202407))


def test_compaction_keeps_final_answers(spark, odd):
    from coinweave.operators import ledger as L
    from coinweave.operators.versions import final_table, valid_ledger
    from coinweave.plans import store

    out = tempfile.mkdtemp(prefix="compact-")
    counts = {r.address_month: (r.rows_before, r.rows_after) for r in store.compact_months(spark, odd, out).collect()}
    raw = t.read_table(spark, odd, t.LEDGER)
    compacted = store.compacted_ledger(spark, odd, out)
    assert compacted.count() == sum(a for _, a in counts.values())
    second = store.compact_months(spark, odd, out).collect()
    assert {r.address_month: (r.rows_before, r.rows_after) for r in second} == {m: (a, a) for m, (_, a) in counts.items()}
    # Deduplicating what was compacted removes nothing, and answers on final rows are unchanged.
    again = final_table(compacted, t.LEDGER)
    assert again.count() == compacted.count()
    before = {r.address: r.balance for r in L.address_balance(valid_ledger(final_table(raw, t.LEDGER))).collect()}
    after = {r.address: r.balance for r in L.address_balance(valid_ledger(again)).collect()}
    assert before == after
