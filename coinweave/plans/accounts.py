"""Address statements, coin audits, fee rates and value traces over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.functions.exprs import seeded_hash
from coinweave.operators import accounts, audit, tracing
from coinweave.operators import ledger as L
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.plans.common import final, valid
from coinweave.session import checkpointed, work_dir
from coinweave.sources import tables as t

INPUT_COLUMNS = ["txid", "vin_index", "block_height", "coinbase", "vin_txid", "vin_vout", "prevout_value", "prevout_scriptPubKey_address"]
OUTPUT_COLUMNS = ["txid", "vout_index", "block_height", "value", "scriptPubKey_address"]


def _named(spark: SparkSession, values: list[str], column: str) -> DataFrame:
    return spark.createDataFrame([(v,) for v in values], f"{column} string")


def balance_history(spark: SparkSession, root: str, addresses: list[str] | None = None) -> DataFrame:
    """The account statement of the given addresses, by default of all."""
    if addresses is None:
        return accounts.balance_history(valid(spark, root))
    # The address is part of the key, so the rows of others can go before the deduplication.
    rows = t.read_table(spark, root, t.LEDGER).join(F.broadcast(_named(spark, addresses, "address")), "address", "left_semi")
    return accounts.balance_history(valid_ledger(final_table(rows, t.LEDGER)))


def address_counterparties(spark: SparkSession, root: str, addresses: list[str] | None = None) -> DataFrame:
    """Whom the given addresses paid or were paid by; by default those of the five that received most."""
    rows = valid(spark, root)
    given = L.high_value_movements(rows, 1, 5) if addresses is None else _named(spark, addresses, "address")
    return accounts.address_counterparties(rows, given)


def address_first_funding(spark: SparkSession, root: str) -> DataFrame:
    """Where the money of each address first came from."""
    return accounts.address_first_funding(valid(spark, root))


def audit_coins(spark: SparkSession, root: str) -> DataFrame:
    """Every spend and fee over the whole history that contradicts the coins stored."""
    inputs, outputs = final(spark, root, t.INPUTS, INPUT_COLUMNS), final(spark, root, t.OUTPUTS, OUTPUT_COLUMNS)
    txs = final(spark, root, t.TXS, ["txid", "block_height", "fee"])
    return audit.spend_findings(inputs, outputs).unionByName(audit.fee_findings(txs, inputs, outputs))


def fee_rates(spark: SparkSession, root: str) -> DataFrame:
    """What transactions paid to be mined on each day."""
    return audit.fee_rates(final(spark, root, t.TXS, ["txid", "vsize", "fee", "transaction_date"]))


def sample_txids(spark: SparkSession, root: str, n: int = 5, seed: str = "44") -> list[str]:
    txids = t.read_table(spark, root, t.TXS).select("txid").distinct()
    return [r.txid for r in txids.orderBy(seeded_hash("txid", seed), "txid").limit(n).collect()]


def trace_value_forward(spark: SparkSession, root: str, txids: list[str] | None = None) -> DataFrame:
    """Which addresses now hold the money of the given transactions, by default of five sampled ones."""
    given = _named(spark, sorted(set(sample_txids(spark, root) if txids is None else txids)), "txid")
    inputs = checkpointed(final(spark, root, t.INPUTS, INPUT_COLUMNS).select("txid", "vin_txid", "vin_vout", "prevout_value"))
    outputs = final(spark, root, t.OUTPUTS, OUTPUT_COLUMNS).select("txid", "vout_index", "value", "scriptPubKey_address")
    return tracing.value_held(tracing.transaction_shares(given, inputs, outputs), inputs, outputs)


def holdings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How the money in circulation is spread over small and large holders, month by month."""
    return accounts.holdings_by_month(valid(spark, root))


def wallet_flows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Money that moves between likely wallets; writes every address with its wallet to ``out_dir``."""
    path = f"{out_dir or work_dir(spark, 'wallets')}/wallets"
    rows = valid(spark, root)
    owners = accounts.wallets(rows)
    owners.write.parquet(path)
    return accounts.wallet_flows(rows, spark.read.schema(owners.schema).parquet(path))
