"""Stored tables, read from one folder holding ``<name>.parquet`` per table.

Readers select only the columns a job asks for, so Parquet column pruning and predicate
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BLOCKS = "chain_blocks"
TXS = "chain_txs"
INPUTS = "tx_inputs"
OUTPUTS = "tx_outputs"
LEDGER = "address_ledger"
FEED = "block_feed"
G_VERTICES = "graph_tx_vertices"
G_INPUTS = "graph_input_edges"
G_OUTPUTS = "graph_output_edges"

# Identity of a stored row; the revision rule keeps one row per key.
TABLE_KEYS = {
    BLOCKS: ["hash"],
    TXS: ["txid"],
    INPUTS: ["txid", "vin_index"],
    OUTPUTS: ["txid", "vout_index"],
    LEDGER: ["address", "direction", "txid", "source_index"],
}

# Month partition column of each stored table.
MONTH_COLUMN = {
    BLOCKS: "block_month",
    TXS: "transaction_month",
    INPUTS: "input_month",
    OUTPUTS: "output_month",
    LEDGER: "address_month",
}

# Calendar columns computed from the block time of the same row: rows that agree on the block
# time agree on these too.
DERIVED_FROM = {
    BLOCKS: {c: "time" for c in ("block_datetime", "block_date", "block_month")},
    TXS: {c: "block_time" for c in ("transaction_datetime", "transaction_date", "transaction_month")},
    INPUTS: {c: "block_time" for c in ("input_datetime", "input_date", "input_month")},
    OUTPUTS: {c: "block_time" for c in ("output_datetime", "output_date", "output_month")},
    LEDGER: {c: "block_time" for c in ("address_datetime", "address_date", "address_month")},
}

LEDGER_COLUMNS = ["address", "direction", "txid", "hash", "block_hash", "block_height", "block_time",
                  "utxo_txid", "utxo_vout", "source_index", "value", "value_delta", "revision"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table of the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
