"""Queries against their DuckDB reference statements, on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from compare import same_rows
from coinweave.plans import graph, ledger

PAIRS = [
    (ledger.latest_revision, ledger.LATEST_REVISION_SQL),
    (ledger.address_balance, ledger.ADDRESS_BALANCE_SQL),
    (ledger.unspent_outputs, ledger.UNSPENT_OUTPUTS_SQL),
    (ledger.utxo_age_distribution, ledger.UTXO_AGE_DISTRIBUTION_SQL),
    (ledger.high_value_movements, ledger.HIGH_VALUE_MOVEMENTS_SQL),
    (ledger.new_address_activity, ledger.NEW_ADDRESS_ACTIVITY_SQL),
    (ledger.block_unique_addresses, ledger.BLOCK_UNIQUE_ADDRESSES_SQL),
    (ledger.month_address_stats, ledger.MONTH_ADDRESS_STATS_SQL),
    (ledger.block_address_stats, ledger.BLOCK_ADDRESS_STATS_SQL),
    (ledger.block_value_totals, ledger.BLOCK_VALUE_TOTALS_SQL),
    (ledger.address_profile, ledger.ADDRESS_PROFILE_SQL),
    (ledger.block_summary, ledger.BLOCK_SUMMARY_SQL),
    (ledger.hash_sample, ledger.HASH_SAMPLE_SQL),
    (ledger.sample_heights, ledger.SAMPLE_HEIGHTS_SQL),
    (ledger.expected_graph_counts, ledger.EXPECTED_GRAPH_COUNTS_SQL),
    (ledger.orphan_transactions, ledger.ORPHAN_TRANSACTIONS_SQL),
    (ledger.check_hash_confusion, ledger.CHECK_HASH_CONFUSION_SQL),
    (ledger.utxo_spend_chains, ledger.UTXO_SPEND_CHAINS_SQL),
    (ledger.addressless_outputs, ledger.ADDRESSLESS_OUTPUTS_SQL),
    (ledger.addressless_inputs, ledger.ADDRESSLESS_INPUTS_SQL),
    (ledger.block_at_height, ledger.BLOCK_AT_HEIGHT_SQL),
    (ledger.chain_bounds, ledger.CHAIN_BOUNDS_SQL),
    (ledger.blocks_in_month, ledger.BLOCKS_IN_MONTH_SQL),
    (ledger.block_txids, ledger.BLOCK_TXIDS_SQL),
    (ledger.block_ledger_rows, ledger.BLOCK_LEDGER_ROWS_SQL),
    (ledger.ledger_page, ledger.LEDGER_PAGE_SQL),
    (graph.graph_tip, graph.GRAPH_TIP_SQL),
    (graph.graph_stats, graph.GRAPH_STATS_SQL),
    (graph.block_address_summary, graph.BLOCK_ADDRESS_SUMMARY_SQL),
    (graph.address_one_hop, graph.ADDRESS_ONE_HOP_SQL),
    (graph.block_output_addresses, graph.BLOCK_OUTPUT_ADDRESSES_SQL),
    (graph.lookup_tx, graph.LOOKUP_TX_SQL),
    (graph.tx_output_neighbors, graph.TX_OUTPUT_NEIGHBORS_SQL),
    (graph.tx_input_neighbors, graph.TX_INPUT_NEIGHBORS_SQL),
    (graph.graph_tx_coverage, graph.GRAPH_TX_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[f.__name__ for f, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    ok, msg = same_rows(fn(spark, root), root, sql)
    assert ok, msg
