"""Graph CSV export and import: an exact round trip of the lean graph (amounts to 8 places)."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from coinweave.plans import store


def test_csv_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="graph-csv-")
    exported = {(r.month, r.file): r.rows for r in store.export_graph_csv(spark, sf001, out).collect()}
    loaded = {(r.month, r.file): r.rows for r in store.import_graph_csv(spark, sf001, csv_dir=out).collect()}
    assert exported == loaded
    frames = store.lean_graph(spark, sf001)
    months = {m for m, _ in exported}
    assert months == set(range(min(months), max(months) + 1)) - {m for m in range(min(months), max(months) + 1)
                                                                 if not 1 <= m % 100 <= 12}
    for name, df in frames.items():
        back = store.read_graph_csv(spark, out, name)
        cols = [c for c in df.columns if c != "month"]
        fix = [F.round(F.col(c), 8).alias(c) if c == "value" else F.col(c) for c in cols]
        want = sorted(map(tuple, df.select(*fix, "month").collect()), key=repr)
        got = sorted(map(tuple, back.select(*fix, "month").collect()), key=repr)
        assert got == want, name
    text = spark.read.text(f"{out}/month={min(months)}/file=tx_vertices").first()[0]
    assert text == ":VID,txid,hash,block_hash,block_height,block_time"
    assert not spark.read.text(f"{out}/month=*/file=*").where(F.col("value").rlike("[0-9]E-[0-9]")).count()
