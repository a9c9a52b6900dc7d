"""Follow the raw block feed as a stream and cascade each batch into the five tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinweave.plans.ingest import ingest_batch, table_month_counts
from coinweave.sources import feed as FD
from coinweave.sources.batches import BatchStore


def run_block_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int = 1, available_now: bool = True,
                     poll_seconds: int = 120) -> DataFrame:
    """Ingest feed files landing in ``landing_dir`` (Parquet: fetch_id, fetched_at, body).

    ``available_now`` processes what has landed, in several micro-batches, and stops (a
    single pass); otherwise the query keeps following the folder, polling every
    ``poll_seconds``. Blocks already committed are skipped, so a block fetched twice, late or
    in another batch is written once. Returns (table, month, rows) of the committed tables.
    """
    store = BatchStore(spark, out_dir)
    feed = (spark.readStream.schema(FD.FEED_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            ingest_batch(batch, store, batch_id)
        finally:
            batch.unpersist()

    w = feed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=f"{poll_seconds} seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
    return table_month_counts(store)
