"""Ingestion: the raw block feed into five month-partitioned tables.

Feed lines are parsed once with the declared schema; invalid lines go to a quarantine table.
Valid blocks, one per hash (latest fetch), are staged as a nested Parquet table (a written table
in the shared folder that cuts lineage), and the five tables are unfolded from the staged
blocks with narrow operators. A block that a later batch brings again is taken from the latest fetch;
readers see each block hash once, however often it was fetched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.functions.exprs import utc_month
from coinweave.operators import unfold as U
from coinweave.session import work_dir
from coinweave.sources import feed as FD
from coinweave.sources import tables as t
from coinweave.sources.batches import BatchStore

# Written table -> its UTC month column and the column its files are sorted by.
LAYOUT = {
    "blocks": ("block_month", ["height"]),
    "transactions": ("transaction_month", ["block_height", "txid"]),
    "inputs": ("input_month", ["block_height", "txid"]),
    "outputs": ("output_month", ["block_height", "txid"]),
    "addresses": ("address_month", ["address"]),
}


def ingest_batch(feed: DataFrame, store: BatchStore, batch_id: int) -> None:
    """Validate, deduplicate and unfold one batch of feed rows, then commit it."""
    # JSON is parsed once: the parsed lines are staged, and the quarantine, the choice of one
    # fetch per block and the unfolding all read the staged table.
    parsed = FD.parse_feed(feed)
    store.write(parsed, "parsed", batch_id)
    parsed = store.read_batch("parsed", batch_id, parsed)
    store.write(FD.quarantine(parsed), "quarantine", batch_id)
    blocks = FD.feed_blocks(parsed)
    earlier = store.read("staged_blocks", below=batch_id)
    if earlier is not None:
        seen = earlier.groupBy("hash").agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_seen"))
        blocks = (blocks.join(seen, "hash", "left")
                  .where(F.col("_seen").isNull() | (F.struct("fetched_at", "fetch_id") > F.col("_seen"))).drop("_seen"))
    staged_blocks = blocks.withColumn("block_month", utc_month("time"))
    store.write(staged_blocks, "staged_blocks", batch_id, partition_by="block_month")
    staged = store.read_batch("staged_blocks", batch_id, staged_blocks)
    txs = U.transactions(staged)
    ins, outs = U.inputs(txs), U.outputs(txs)
    tables = {"blocks": U.block_headers(staged), "transactions": U.stored_transactions(txs),
              "inputs": ins, "outputs": outs, "addresses": U.address_ledger(ins, outs)}
    for name, df in tables.items():
        month, order = LAYOUT[name]
        store.write(df, name, batch_id, partition_by=month, sort_by=order)
    store.commit(batch_id)


def current_rows(store: BatchStore, name: str) -> DataFrame | None:
    """Committed rows of one table, each block from the last batch that wrote it (its latest fetch)."""
    rows, blocks = store.read(name), store.read("staged_blocks")
    if rows is None or blocks is None:
        return None
    key = "hash" if name == "blocks" else "block_hash"
    last = blocks.groupBy(F.col("hash").alias(key)).agg(F.max("batch").alias("batch"))
    return rows.join(last, [key, "batch"], "left_semi")


def table_month_counts(store: BatchStore) -> DataFrame:
    """(table, month, rows) over the committed batches."""
    out = None
    for name, (month, _) in LAYOUT.items():
        df = current_rows(store, name)
        if df is None:
            continue
        c = df.groupBy(F.col(month).cast("int").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
        c = c.select(F.lit(name).alias("table"), "month", "rows")
        out = c if out is None else out.unionByName(c)
    if out is None:
        return store.spark.createDataFrame([], "table string, month int, rows bigint")
    return out


def ingest_feed(feed: DataFrame, out_dir: str, batch_id: int = 0) -> DataFrame:
    store = BatchStore(feed.sparkSession, out_dir)
    ingest_batch(feed, store, batch_id)
    return table_month_counts(store)


def ingest_blocks(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the whole block feed of ``root`` into five tables under a new output folder."""
    out_dir = out_dir or work_dir(spark, "ingest")
    return ingest_feed(t.read_table(spark, root, t.FEED), out_dir)


def committed_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    return current_rows(BatchStore(spark, out_dir), table)
