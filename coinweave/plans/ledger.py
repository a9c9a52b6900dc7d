"""Ledger and stored-table queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir, seeded_hash
from coinweave.operators import ledger as L
from coinweave.operators.versions import block_at_height as pick_blocks
from coinweave.operators.versions import final_table
from coinweave.plans.common import final, final_in_months, scalar, valid
from coinweave.sources import tables as t

WIDE = "decimal(38,8)"


def latest_revision(spark: SparkSession, root: str) -> DataFrame:
    """Final rows of the address ledger (the deduplication every query uses)."""
    return final(spark, root, t.LEDGER).select(*t.LEDGER_COLUMNS)


def address_balance(spark: SparkSession, root: str) -> DataFrame:
    return L.address_balance(valid(spark, root))


def unspent_outputs(spark: SparkSession, root: str) -> DataFrame:
    return L.unspent_outputs(valid(spark, root))


def utxo_age_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Unspent coins by creation month: how much of the UTXO set each month still holds."""
    return L.utxo_age_distribution(valid(spark, root))


def high_value_movements(spark: SparkSession, root: str, min_value=1, k: int = 100) -> DataFrame:
    return L.high_value_movements(valid(spark, root), min_value, k)


def new_address_activity(spark: SparkSession, root: str) -> DataFrame:
    return L.new_address_activity(valid(spark, root))


def block_unique_addresses(spark: SparkSession, root: str) -> DataFrame:
    return L.block_unique_addresses(valid(spark, root))


def month_address_stats(spark: SparkSession, root: str) -> DataFrame:
    return L.month_address_stats(final(spark, root, t.LEDGER))


def block_address_stats(spark: SparkSession, root: str) -> DataFrame:
    return L.block_address_stats(final(spark, root, t.LEDGER))


def block_value_totals(spark: SparkSession, root: str) -> DataFrame:
    return L.block_value_totals(final(spark, root, t.OUTPUTS, ["block_height", "value"]),
                                final(spark, root, t.INPUTS, ["block_height", "prevout_value"]))


def address_profile(spark: SparkSession, root: str) -> DataFrame:
    return L.address_profile(valid(spark, root))


def block_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per standing block with its transaction, address and value figures."""
    blocks = pick_blocks(final(spark, root, t.BLOCKS, ["height", "hash", "time"])).select(
        F.col("height").alias("block_height"), F.col("hash").alias("block_hash"),
        F.col("time").alias("block_time"))
    txs = (final(spark, root, t.TXS, ["block_height", "txid"]).groupBy("block_height")
           .agg(F.count_distinct("txid").alias("tx_count")))
    v = valid(spark, root)
    sides = L.block_address_sides(v)
    values = block_value_totals(spark, root)
    j = (blocks.join(txs, "block_height", "left").join(sides, "block_height", "left")
               .join(values, "block_height", "left"))
    zero = F.lit(0)
    return j.select(
        "block_height", "block_hash", "block_time",
        F.coalesce("tx_count", zero).cast("bigint").alias("tx_count"),
        F.coalesce("total_unique", zero).cast("bigint").alias("unique_addresses"),
        F.coalesce("output_sum", zero).cast(WIDE).alias("output_sum"),
        F.coalesce("prevout_sum", zero).cast(WIDE).alias("prevout_sum"),
        F.coalesce("input_addresses", zero).cast("bigint").alias("input_addresses"),
        F.coalesce("output_addresses", zero).cast("bigint").alias("output_addresses"),
        F.coalesce("both_sides", zero).cast("bigint").alias("both_sides"),
        F.coalesce("total_unique", zero).cast("bigint").alias("total_unique"))


def hash_sample(spark: SparkSession, root: str, seed: str = "42", n: int = 5) -> DataFrame:
    """The first ``n`` final transactions by seeded MD5 of the txid (ties by txid)."""
    cand = final(spark, root, t.TXS, ["txid", "block_height"]).select("txid", "block_height").withColumn("_h", seeded_hash("txid", seed))
    top = cand.orderBy("_h", "txid").limit(n)
    return top.select("txid", "block_height",
                      F.row_number().over(Window.orderBy("_h", "txid")).cast("int").alias("sample_rank"))


def sample_heights(spark: SparkSession, root: str, n: int | None = 20, seed: str = "42",
                   span: int = 200) -> DataFrame:
    """Heights ``max(0, tip - span) .. tip``, or a seeded sample of ``n`` of them, ascending.

    The range is generated from the one-row tip aggregate with ``sequence``/``explode``, so it
    never passes through the driver.
    """
    tip = t.read_table(spark, root, t.BLOCKS).agg(F.max("height").alias("tip"))
    heights = tip.where(F.col("tip").isNotNull()).select(
        F.explode(F.sequence(F.greatest(F.lit(0).cast("bigint"), F.col("tip") - span), F.col("tip"))).alias("height"))
    if n is None:
        return heights.orderBy("height")
    picked = heights.withColumn("_h", seeded_hash("height", seed)).orderBy("_h", "height").limit(n)
    return picked.select("height").orderBy("height")


def expected_graph_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.expected_graph_counts(final(spark, root, t.TXS, ["txid", "transaction_month"]), valid(spark, root))


def orphan_transactions(spark: SparkSession, root: str) -> DataFrame:
    txs = final(spark, root, t.TXS, ["block_hash"]).select("block_hash")
    hashes = t.read_table(spark, root, t.BLOCKS).select(F.col("hash").alias("block_hash")).distinct()
    return txs.join(hashes, "block_hash", "left_anti").agg(F.count(F.lit(1)).alias("orphans"))


def check_hash_confusion(spark: SparkSession, root: str) -> DataFrame:
    def confused(df):
        return df.agg(F.count_if((F.col("block_hash") == F.col("hash")) | (F.col("block_hash") == F.col("txid"))).alias("rows"))
    txs = confused(final(spark, root, t.TXS, ["block_hash", "hash", "txid"])).select(F.lit("transactions").alias("table"), "rows")
    led = confused(final(spark, root, t.LEDGER)).select(F.lit("addresses").alias("table"), "rows")
    return txs.unionByName(led)


def utxo_spend_chains(spark: SparkSession, root: str, month: int | None = None,
                      import_start: int = 200901) -> DataFrame:
    v = valid(spark, root)
    if month is None:
        month = scalar(v.where(lower_dir() == "input").agg(F.max("address_month")))
    if month is None:
        return L.utxo_spend_chains(v.limit(0), 0, import_start)
    return L.utxo_spend_chains(v, int(month), import_start)


def addressless_outputs(spark: SparkSession, root: str, height=None, limit: int = 100) -> DataFrame:
    cols = ["block_height", "txid", "vout_index", "n", "value", "scriptPubKey_type", "scriptPubKey_address"]
    return L.addressless_outputs(final(spark, root, t.OUTPUTS, cols), height, limit)


def addressless_inputs(spark: SparkSession, root: str, height=None, limit: int = 100) -> DataFrame:
    return L.addressless_inputs(final(spark, root, t.INPUTS), height, limit)


def validate_month_range(from_month: int, to_month: int) -> None:
    for m in (from_month, to_month):
        if not (1 <= int(m) % 100 <= 12) or int(m) < 100:
            raise ValueError(f"invalid month {m}: expected YYYYMM with MM in 01..12")
    if from_month > to_month:
        raise ValueError(f"invalid month range: {from_month} is after {to_month}")


def scan_table_final(spark: SparkSession, root: str, from_month: int = 202401, to_month: int = 202406,
                     heights=None) -> DataFrame:
    """Final transactions of an inclusive month range; a height filter applies after dedup.

    The month filter is on the partition column, so only the requested months are read.
    """
    validate_month_range(from_month, to_month)
    df = t.read_table(spark, root, t.TXS).where(F.col("transaction_month").between(from_month, to_month))
    df = final_table(df, t.TXS, ["block_hash", "block_height", "block_time", "txid", "hash", "version", "size",
                                 "vsize", "weight", "locktime", "fee", "revision", "transaction_month"])
    if heights is not None:
        lo, hi = heights
        df = df.where(F.col("block_height").between(lo, hi))
    return df.select("block_hash", "block_height", "block_time", "txid", "hash", "version", "size", "vsize",
                     "weight", "locktime", "fee", "revision", "transaction_month")


def block_at_height(spark: SparkSession, root: str) -> DataFrame:
    return pick_blocks(t.read_table(spark, root, t.BLOCKS)).select("height", "block_month", "hash")


def chain_bounds(spark: SparkSession, root: str, after_month: int = 202412) -> DataFrame:
    b = final(spark, root, t.BLOCKS, ["height", "block_month"])
    return b.agg(F.max("height").alias("max_height"), F.max("block_month").cast("int").alias("max_month"),
                 F.min(F.when(F.col("block_month") > after_month, F.col("height"))).alias("first_height_after"))


def blocks_in_month(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    raw = t.read_table(spark, root, t.BLOCKS)
    if month is None:
        month = scalar(raw.agg(F.max("block_month")))
    if month is None:
        return raw.select("block_month", "height", "hash").limit(0)
    return (final_in_months(spark, root, t.BLOCKS, [int(month)])
            .select("block_month", "height", "hash").orderBy("height", "hash"))


def block_txids(spark: SparkSession, root: str) -> DataFrame:
    return final(spark, root, t.TXS, ["block_height", "txid"]).select("block_height", "txid").distinct().orderBy("block_height", "txid")


def block_ledger_rows(spark: SparkSession, root: str, height=None) -> DataFrame:
    f = final(spark, root, t.LEDGER)
    if height is None:
        height = scalar(f.agg(F.max("block_height")))
    return (f.where(F.col("block_height") == height).select(*t.LEDGER_COLUMNS)
             .orderBy("address", "txid", "direction", "source_index", "utxo_vout"))


def ledger_page(spark: SparkSession, root: str, month: int | None = None, offset: int = 2000,
                limit: int = 2000) -> DataFrame:
    """One page of a month's final ledger rows in a stable total order.

    For browsing only: bulk transfer should scan the month instead of paging through it.
    """
    if month is None:
        month = scalar(t.read_table(spark, root, t.LEDGER).agg(F.min("address_month")))
    rows = final_in_months(spark, root, t.LEDGER, [month]).select(*t.LEDGER_COLUMNS)
    order = ["block_height", "txid", "direction", "source_index", "address", "utxo_txid", "utxo_vout"]
    return rows.orderBy(*order).offset(offset).limit(limit)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (registered as views under their names) that state
# what the queries above return; the tests compare each query with its statement.

def _final_cte(name: str, table: str, keys: str, rest: list[str]) -> str:
    order = ", ".join(["revision DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    return (f"{name} AS (SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY {order}) = 1)")


FINAL_LEDGER_SQL = _final_cte(
    "final_ledger", "address_ledger", "address, direction, txid, source_index",
    ["hash", "block_hash", "block_height", "block_time", "utxo_txid", "utxo_vout", "value", "value_delta",
     "address_datetime", "address_date", "address_month"])
VALID_LEDGER_SQL = FINAL_LEDGER_SQL + (", valid AS (SELECT * FROM final_ledger "
                                       "WHERE lower(direction) IN ('input', 'output'))")
FINAL_TXS_SQL = _final_cte(
    "final_txs", "chain_txs", "txid",
    ["block_hash", "block_height", "block_time", "block_mediantime", "hash", "version", "size", "vsize", "weight",
     "locktime", "fee", "hex", "transaction_datetime", "transaction_date", "transaction_month"])
FINAL_OUTPUTS_SQL = _final_cte(
    "final_outputs", "tx_outputs", "txid, vout_index",
    ["block_hash", "block_height", "block_time", "hash", "value", "n", "scriptPubKey_asm", "scriptPubKey_desc",
     "scriptPubKey_hex", "scriptPubKey_address", "scriptPubKey_type", "output_datetime", "output_date", "output_month"])
FINAL_INPUTS_SQL = _final_cte(
    "final_inputs", "tx_inputs", "txid, vin_index",
    ["block_hash", "block_height", "block_time", "hash", "coinbase", "vin_txid", "vin_vout", "scriptSig_asm",
     "scriptSig_hex", "txinwitness", "sequence", "prevout_generated", "prevout_height", "prevout_value",
     "prevout_scriptPubKey_asm", "prevout_scriptPubKey_desc", "prevout_scriptPubKey_hex",
     "prevout_scriptPubKey_address", "prevout_scriptPubKey_type", "input_datetime", "input_date", "input_month"])
FINAL_BLOCKS_SQL = _final_cte(
    "final_blocks", "chain_blocks", "hash",
    ["confirmations", "height", "version", "versionHex", "merkleroot", "time", "mediantime", "nonce", "bits", "target",
     "difficulty", "chainwork", "nTx", "previousblockhash", "nextblockhash", "strippedsize", "size", "weight",
     "block_datetime", "block_date", "block_month"])

LATEST_REVISION_SQL = f"""WITH {FINAL_LEDGER_SQL}
SELECT address, direction, txid, hash, block_hash, block_height, block_time, utxo_txid, utxo_vout, source_index,
       value, value_delta, revision FROM final_ledger"""

ADDRESS_BALANCE_SQL = f"""WITH {VALID_LEDGER_SQL}
SELECT address, CAST(sum(value_delta) AS DECIMAL(38, 8)) AS balance FROM valid GROUP BY address"""

UNSPENT_OUTPUTS_SQL = f"""WITH {VALID_LEDGER_SQL}
SELECT c.address, c.utxo_txid, c.utxo_vout, c.value FROM valid c
WHERE lower(c.direction) = 'output' AND NOT EXISTS (
  SELECT 1 FROM valid d WHERE lower(d.direction) = 'input' AND d.address = c.address
    AND d.utxo_txid = c.utxo_txid AND d.utxo_vout = c.utxo_vout)"""

UTXO_AGE_DISTRIBUTION_SQL = f"""WITH {VALID_LEDGER_SQL}
SELECT c.address_month AS month, count(*) AS utxo_count, CAST(sum(c.value) AS DECIMAL(38, 8)) AS utxo_value
FROM valid c WHERE lower(c.direction) = 'output' AND NOT EXISTS (
  SELECT 1 FROM valid d WHERE lower(d.direction) = 'input' AND d.address = c.address
    AND d.utxo_txid = c.utxo_txid AND d.utxo_vout = c.utxo_vout)
GROUP BY c.address_month"""

HIGH_VALUE_MOVEMENTS_SQL = f"""WITH {VALID_LEDGER_SQL},
r AS (SELECT address, CAST(sum(value) AS DECIMAL(38, 8)) AS value FROM valid
      WHERE lower(direction) = 'output' GROUP BY address)
SELECT address, value, CAST(row_number() OVER (ORDER BY value DESC, address) AS INTEGER) AS rank
FROM r WHERE value >= 1 ORDER BY value DESC, address LIMIT 100"""

NEW_ADDRESS_ACTIVITY_SQL = f"""WITH {VALID_LEDGER_SQL},
f AS (SELECT address, min(block_height) AS first FROM valid GROUP BY address)
SELECT v.block_height, v.address,
  CAST(coalesce(sum(CASE WHEN lower(direction) = 'output' THEN value END), 0) AS DECIMAL(38, 8)) AS received,
  CAST(coalesce(sum(CASE WHEN lower(direction) = 'input' THEN value END), 0) AS DECIMAL(38, 8)) AS spent,
  v.block_height = f.first AS is_new
FROM valid v JOIN f USING (address) GROUP BY v.block_height, v.address, f.first"""

BLOCK_UNIQUE_ADDRESSES_SQL = f"""WITH {VALID_LEDGER_SQL}
SELECT block_height, count(DISTINCT address) AS unique_addresses FROM valid GROUP BY block_height"""

MONTH_ADDRESS_STATS_SQL = f"""WITH {FINAL_LEDGER_SQL}
SELECT address_month, count(*) AS rows, count(DISTINCT address) AS unique_addresses
FROM final_ledger GROUP BY address_month"""

BLOCK_ADDRESS_STATS_SQL = f"""WITH {FINAL_LEDGER_SQL}
SELECT address_month, block_height, block_hash, count(*) AS rows, count(DISTINCT address) AS unique_addresses
FROM final_ledger GROUP BY address_month, block_height, block_hash"""

BLOCK_VALUE_TOTALS_SQL = f"""WITH {FINAL_OUTPUTS_SQL}, {FINAL_INPUTS_SQL},
o AS (SELECT block_height, sum(value) AS s FROM final_outputs GROUP BY block_height),
i AS (SELECT block_height, sum(prevout_value) AS s FROM final_inputs GROUP BY block_height)
SELECT coalesce(o.block_height, i.block_height) AS block_height,
  CAST(coalesce(o.s, 0) AS DECIMAL(38, 8)) AS output_sum, CAST(coalesce(i.s, 0) AS DECIMAL(38, 8)) AS prevout_sum
FROM o FULL OUTER JOIN i ON o.block_height = i.block_height"""

ADDRESS_PROFILE_SQL = f"""WITH {VALID_LEDGER_SQL},
u AS (SELECT c.address, count(*) AS n, sum(c.value) AS v FROM valid c
      WHERE lower(c.direction) = 'output' AND NOT EXISTS (
        SELECT 1 FROM valid d WHERE lower(d.direction) = 'input' AND d.address = c.address
          AND d.utxo_txid = c.utxo_txid AND d.utxo_vout = c.utxo_vout) GROUP BY c.address),
p AS (SELECT address, min(block_height) AS first_height, max(block_height) AS last_height,
        min(block_time) AS first_time, max(block_time) AS last_time,
        coalesce(sum(CASE WHEN lower(direction) = 'output' THEN value END), 0) AS received,
        coalesce(sum(CASE WHEN lower(direction) = 'input' THEN value END), 0) AS sent,
        count(DISTINCT txid) AS tx_count FROM valid GROUP BY address)
SELECT p.address, first_height, last_height, first_time, last_time, CAST(received AS DECIMAL(38, 8)) AS received,
  CAST(sent AS DECIMAL(38, 8)) AS sent, CAST(received - sent AS DECIMAL(38, 8)) AS balance, tx_count,
  coalesce(u.n, 0) AS utxo_count, CAST(coalesce(u.v, 0) AS DECIMAL(38, 8)) AS utxo_value
FROM p LEFT JOIN u USING (address)"""

HASH_SAMPLE_SQL = f"""WITH {FINAL_TXS_SQL}
SELECT txid, block_height, CAST(row_number() OVER (ORDER BY md5(txid || '|42'), txid) AS INTEGER) AS sample_rank
FROM final_txs ORDER BY md5(txid || '|42'), txid LIMIT 5"""

ORPHAN_TRANSACTIONS_SQL = f"""WITH {FINAL_TXS_SQL}
SELECT count(*) AS orphans FROM final_txs t WHERE NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.hash = t.block_hash)"""

CHECK_HASH_CONFUSION_SQL = f"""WITH {FINAL_TXS_SQL}, {FINAL_LEDGER_SQL}
SELECT 'transactions' AS "table", count(*) FILTER (WHERE block_hash = hash OR block_hash = txid) AS rows FROM final_txs
UNION ALL
SELECT 'addresses', count(*) FILTER (WHERE block_hash = hash OR block_hash = txid) FROM final_ledger"""

ADDRESSLESS_OUTPUTS_SQL = f"""WITH {FINAL_OUTPUTS_SQL}
SELECT block_height, txid, vout_index, n, value, scriptPubKey_type, scriptPubKey_address FROM final_outputs
WHERE scriptPubKey_address IS NULL OR scriptPubKey_address = '' ORDER BY block_height, txid, vout_index LIMIT 100"""

ADDRESSLESS_INPUTS_SQL = f"""WITH {FINAL_INPUTS_SQL}
SELECT block_height, txid, vin_index, coinbase, vin_txid, vin_vout, prevout_scriptPubKey_type FROM final_inputs
WHERE prevout_scriptPubKey_address IS NULL OR prevout_scriptPubKey_address = ''
ORDER BY block_height, txid, vin_index LIMIT 100"""

BLOCK_AT_HEIGHT_SQL = """SELECT height, block_month, hash FROM chain_blocks
QUALIFY row_number() OVER (PARTITION BY height ORDER BY revision DESC, hash) = 1"""

CHAIN_BOUNDS_SQL = f"""WITH {FINAL_BLOCKS_SQL}
SELECT max(height) AS max_height, max(block_month) AS max_month,
  min(height) FILTER (WHERE block_month > 202412) AS first_height_after FROM final_blocks"""

BLOCKS_IN_MONTH_SQL = f"""WITH {FINAL_BLOCKS_SQL}
SELECT block_month, height, hash FROM final_blocks
WHERE block_month = (SELECT max(block_month) FROM chain_blocks) ORDER BY height, hash"""

BLOCK_TXIDS_SQL = f"""WITH {FINAL_TXS_SQL}
SELECT DISTINCT block_height, txid FROM final_txs ORDER BY block_height, txid"""

BLOCK_LEDGER_ROWS_SQL = f"""WITH {FINAL_LEDGER_SQL}
SELECT address, direction, txid, hash, block_hash, block_height, block_time, utxo_txid, utxo_vout, source_index,
       value, value_delta, revision FROM final_ledger
WHERE block_height = (SELECT max(block_height) FROM final_ledger)
ORDER BY address, txid, direction, source_index, utxo_vout"""

LEDGER_PAGE_SQL = f"""WITH {FINAL_LEDGER_SQL}
SELECT address, direction, txid, hash, block_hash, block_height, block_time, utxo_txid, utxo_vout, source_index,
       value, value_delta, revision FROM final_ledger
WHERE address_month = (SELECT min(address_month) FROM address_ledger)
ORDER BY block_height, txid, direction, source_index, address, utxo_txid, utxo_vout LIMIT 2000 OFFSET 2000"""

EXPECTED_GRAPH_COUNTS_SQL = f"""WITH {FINAL_TXS_SQL}, {VALID_LEDGER_SQL},
t AS (SELECT transaction_month AS month, count(*) AS n FROM final_txs WHERE txid <> '' GROUP BY 1),
i AS (SELECT address_month AS month, count(*) AS n FROM valid WHERE lower(direction) = 'input'
        AND address <> '' AND txid <> '' AND utxo_txid <> '' GROUP BY 1),
o AS (SELECT address_month AS month, count(*) AS n FROM valid WHERE lower(direction) = 'output'
        AND address <> '' AND txid <> '' GROUP BY 1),
m AS (SELECT month FROM t UNION SELECT month FROM i UNION SELECT month FROM o)
SELECT m.month, coalesce(t.n, 0) AS tx_count, coalesce(i.n, 0) AS input_count, coalesce(o.n, 0) AS output_count
FROM m LEFT JOIN t USING (month) LEFT JOIN i USING (month) LEFT JOIN o USING (month)"""

SAMPLE_HEIGHTS_SQL = """WITH tip AS (SELECT max(height) AS tip FROM chain_blocks),
r AS (SELECT unnest(range(greatest(0, tip - 200), tip + 1)) AS height FROM tip)
SELECT height FROM (SELECT height FROM r ORDER BY md5(CAST(height AS VARCHAR) || '|42'), height LIMIT 20)
ORDER BY height"""

UTXO_SPEND_CHAINS_SQL = f"""WITH {VALID_LEDGER_SQL},
m AS (SELECT max(address_month) AS month FROM valid WHERE lower(direction) = 'input')
SELECT d.address, c.utxo_txid AS prev_txid, c.utxo_vout AS prev_vout, d.txid AS spending_txid,
  d.source_index AS input_index, d.value AS input_value, c.value AS output_value, c.address_month AS output_month,
  'addr:' || d.address AS address_vid, 'tx:' || c.utxo_txid AS prev_tx_vid, 'tx:' || d.txid AS spending_tx_vid
FROM valid d JOIN valid c ON d.address = c.address AND d.utxo_txid = c.utxo_txid AND d.utxo_vout = c.utxo_vout, m
WHERE lower(d.direction) = 'input' AND d.address_month = m.month
  AND lower(c.direction) = 'output' AND c.address_month BETWEEN 200901 AND m.month"""

BLOCK_SUMMARY_SQL = f"""WITH {FINAL_BLOCKS_SQL}, {FINAL_TXS_SQL}, {FINAL_OUTPUTS_SQL}, {FINAL_INPUTS_SQL}, {VALID_LEDGER_SQL},
b AS (SELECT height AS block_height, hash AS block_hash, time AS block_time FROM chain_blocks
      QUALIFY row_number() OVER (PARTITION BY height ORDER BY revision DESC, hash) = 1),
tx AS (SELECT block_height, count(DISTINCT txid) AS n FROM final_txs GROUP BY 1),
o AS (SELECT block_height, sum(value) AS s FROM final_outputs GROUP BY 1),
i AS (SELECT block_height, sum(prevout_value) AS s FROM final_inputs GROUP BY 1),
pa AS (SELECT block_height, address, bool_or(lower(direction) = 'input') AS isin,
         bool_or(lower(direction) = 'output') AS isout FROM valid GROUP BY 1, 2),
s AS (SELECT block_height, count(*) FILTER (WHERE isin) AS ia, count(*) FILTER (WHERE isout) AS oa,
        count(*) FILTER (WHERE isin AND isout) AS bo, count(*) AS tu FROM pa GROUP BY 1)
SELECT b.block_height, b.block_hash, b.block_time, coalesce(tx.n, 0) AS tx_count, coalesce(s.tu, 0) AS unique_addresses,
  CAST(coalesce(o.s, 0) AS DECIMAL(38, 8)) AS output_sum, CAST(coalesce(i.s, 0) AS DECIMAL(38, 8)) AS prevout_sum,
  coalesce(s.ia, 0) AS input_addresses, coalesce(s.oa, 0) AS output_addresses, coalesce(s.bo, 0) AS both_sides,
  coalesce(s.tu, 0) AS total_unique
FROM b LEFT JOIN tx USING (block_height) LEFT JOIN o USING (block_height) LEFT JOIN i USING (block_height)
LEFT JOIN s USING (block_height)"""
