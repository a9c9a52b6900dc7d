"""Unfolding nested blocks into the five stored tables.

Every step is narrow (``explode``/``posexplode`` and projections), so a batch of blocks is
unfolded inside the tasks that parsed it: nothing shuffles until the write lays out months.
Amounts are rounded half-even to 8 places here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinweave.functions.exprs import nonempty, to_money, utc_date, utc_datetime, utc_month


def _time_cols(epoch: str, prefix: str):
    return [utc_datetime(epoch).alias(f"{prefix}_datetime"), utc_date(epoch).alias(f"{prefix}_date"),
            utc_month(epoch).alias(f"{prefix}_month")]


def _revision(df: DataFrame):
    return F.col("revision") if "revision" in df.columns else F.lit(0).cast("bigint")


BLOCK_COLUMNS = ["hash", "confirmations", "height", "version", "versionHex", "merkleroot", "time", "mediantime",
                 "nonce", "bits", "target", "difficulty", "chainwork", "nTx", "previousblockhash",
                 "nextblockhash", "strippedsize", "size", "weight"]


def block_headers(blocks: DataFrame) -> DataFrame:
    """Stored block rows: header fields with '' for absent target and neighbour hashes."""
    cols = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in ("target", "previousblockhash", "nextblockhash")
            else F.col(c) for c in BLOCK_COLUMNS]
    return blocks.select(*cols, _revision(blocks).alias("revision"), *_time_cols("time", "block"))


def transactions(blocks: DataFrame) -> DataFrame:
    """One row per element of ``tx`` (a block with no transactions yields none), with block
    context, the nested ``vin``/``vout`` kept for the next unfolding steps."""
    t = blocks.select(F.col("hash").alias("block_hash"), F.col("height").alias("block_height"),
                      F.col("time").alias("block_time"), F.col("mediantime").alias("block_mediantime"),
                      _revision(blocks).alias("revision"), F.explode("tx").alias("t"))
    return t.select("block_hash", "block_height", "block_time", "block_mediantime",
                    *[F.col(f"t.{c}").alias(c) for c in ("txid", "hash", "version", "size", "vsize", "weight", "locktime")],
                    to_money("t.fee").alias("fee"), F.col("t.hex").alias("hex"), "revision",
                    *_time_cols("block_time", "transaction"),
                    F.col("t.vin").alias("vin"), F.col("t.vout").alias("vout"))


TX_COLUMNS = ["block_hash", "block_height", "block_time", "block_mediantime", "txid", "hash", "version", "size",
              "vsize", "weight", "locktime", "fee", "hex", "revision", "transaction_datetime", "transaction_date",
              "transaction_month"]


def stored_transactions(txs: DataFrame) -> DataFrame:
    return txs.select(*TX_COLUMNS)


def inputs(txs: DataFrame) -> DataFrame:
    """One row per ``vin`` element, 0-based ``vin_index``, scriptSig and prevout flattened."""
    i = txs.select("block_hash", "block_height", "block_time", "txid", "hash", "revision",
                   F.posexplode("vin").alias("vin_index", "v"))
    p = "v.prevout"
    return i.select(
        "block_hash", "block_height", "block_time", "txid", "hash", F.col("vin_index").cast("bigint").alias("vin_index"),
        F.col("v.coinbase").alias("coinbase"), F.col("v.txid").alias("vin_txid"), F.col("v.vout").alias("vin_vout"),
        F.col("v.scriptSig.asm").alias("scriptSig_asm"), F.col("v.scriptSig.hex").alias("scriptSig_hex"),
        F.coalesce(F.col("v.txinwitness"), F.array().cast("array<string>")).alias("txinwitness"),
        F.coalesce(F.col("v.sequence"), F.lit(0).cast("bigint")).alias("sequence"),
        F.col(f"{p}.generated").alias("prevout_generated"), F.col(f"{p}.height").alias("prevout_height"),
        to_money(f"{p}.value").alias("prevout_value"),
        *[F.col(f"{p}.scriptPubKey.{c}").alias(f"prevout_scriptPubKey_{c}") for c in ("asm", "desc", "hex", "address", "type")],
        "revision", *_time_cols("block_time", "input"))


def outputs(txs: DataFrame) -> DataFrame:
    """One row per ``vout`` element: position ``vout_index`` and declared ``n`` both kept."""
    o = txs.select("block_hash", "block_height", "block_time", "txid", "hash", "revision",
                   F.posexplode("vout").alias("vout_index", "o"))
    return o.select(
        "block_hash", "block_height", "block_time", "txid", "hash", F.col("vout_index").cast("bigint").alias("vout_index"),
        to_money("o.value").alias("value"), F.col("o.n").alias("n"),
        *[F.col(f"o.scriptPubKey.{c}").alias(f"scriptPubKey_{c}") for c in ("asm", "desc", "hex", "address", "type")],
        "revision", *_time_cols("block_time", "output"))


def _ledger_cols(df, address, direction, utxo_txid, utxo_vout, source_index, value, delta):
    return df.select(F.col(address).alias("address"), F.lit(direction).alias("direction"), "txid", "hash",
                     "block_hash", "block_height", "block_time", F.col(utxo_txid).alias("utxo_txid"),
                     F.col(utxo_vout).alias("utxo_vout"), F.col(source_index).alias("source_index"),
                     F.col(value).alias("value"), delta.alias("value_delta"), "revision",
                     *_time_cols("block_time", "address"))


def ledger_credits(outs: DataFrame) -> DataFrame:
    """A credit per output whose address is neither null nor ''."""
    o = outs.where(nonempty("scriptPubKey_address"))
    return _ledger_cols(o, "scriptPubKey_address", "output", "txid", "vout_index", "vout_index", "value", F.col("value"))


def ledger_debits(ins: DataFrame) -> DataFrame:
    """A debit per spend of an addressed output (never coinbase): value_delta = -value."""
    i = ins.where(nonempty("prevout_scriptPubKey_address") & F.col("vin_txid").isNotNull()
                  & F.col("vin_vout").isNotNull() & F.col("prevout_value").isNotNull())
    return _ledger_cols(i, "prevout_scriptPubKey_address", "input", "vin_txid", "vin_vout", "vin_index",
                        "prevout_value", -F.col("prevout_value"))


def address_ledger(ins: DataFrame, outs: DataFrame) -> DataFrame:
    """Bag union of credits and debits."""
    return ledger_credits(outs).unionByName(ledger_debits(ins))
