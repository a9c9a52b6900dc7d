"""The feed-to-graph job: batching, order and restarts change nothing, and superseded rows leave no edge."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from coinweave.plans.ingest import committed_table, ingest_feed
from coinweave.sources import tables as t
from coinweave.streaming.blocks import run_block_stream


def test_later_fetches_replace_earlier_ones(spark, sf001, tmp_path):
    feed = t.read_table(spark, sf001, t.FEED)
    first = feed.where(F.get_json_object("body", "$.height").isNotNull()).orderBy("fetch_id").limit(3)
    # Made up: the same blocks fetched a day later, when more blocks had been built on them.
    later = first.select((F.col("fetch_id") + 10**6).alias("fetch_id"), (F.col("fetched_at") + F.expr("interval 1 day")).alias("fetched_at"),
                         F.regexp_replace("body", r'"confirmations":\s*\d+', '"confirmations": 777').alias("body"))
    for i, order in enumerate(([first, later], [later, first])):
        where = f"{tmp_path}/{i}"
        for part in order:
            part.write.mode("append").parquet(f"{where}/landing")
            run_block_stream(spark, f"{where}/landing", f"{where}/out", f"{where}/checkpoint")
        ingest_feed(first.union(later), f"{where}/batch")
        for name in ("blocks", "transactions", "addresses"):
            got, expected = (committed_table(spark, f"{where}/{x}", name).drop("batch") for x in ("out", "batch"))
            assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect())), name
        assert {r.confirmations for r in committed_table(spark, f"{where}/out", "blocks").collect()} == {777}
