"""The graph stream ends with what one merge over all rows gives, whatever arrives when."""

from __future__ import annotations

from pyspark.sql import functions as F

from coinweave.sources import tables as t
from coinweave.streaming import graph
from coinweave.streaming.graph import GraphLog, run_graph_stream


def test_ledger_rows_alone_and_superseded_rows(spark, sf001, tmp_path):
    led = t.read_table(spark, sf001, t.LEDGER)
    row = led.where("direction = 'output' AND revision = 0 AND address != '' AND txid != ''").orderBy("txid", "source_index").limit(1)
    # Made up: a payment whose output number a later revision corrects; none of its transactions are ever stored.
    first = row.withColumn("utxo_vout", F.lit(77).cast("long"))
    second = row.withColumn("revision", F.lit(1).cast("long"))
    txs, store = t.read_table(spark, sf001, t.TXS), f"{tmp_path}/store"
    none = [t.read_table(spark, sf001, name).limit(0) for name in (t.G_VERTICES, t.G_INPUTS, t.G_OUTPUTS)]
    GraphLog(spark, store).init_base(*none)
    txs.limit(0).write.parquet(f"{tmp_path}/txs")
    for part, ranks in ((first, {77}), (second, {row.first().utxo_vout})):
        part.write.mode("append").parquet(f"{tmp_path}/ledger")
        counts = run_graph_stream(spark, f"{tmp_path}/txs", f"{tmp_path}/ledger", store, f"{tmp_path}/state", f"{tmp_path}/checkpoint", txs.schema, led.schema)
        assert {r.kind: r.rows for r in counts.collect()} == {"tx_vertex": 0, "input_edge": 0, "output_edge": 1}
        assert {r["rank"] for r in GraphLog(spark, store).view("output_edge").collect()} == ranks


def test_a_failed_batch_is_made_up_for(spark, sf001, tmp_path, monkeypatch):
    led, txs = t.read_table(spark, sf001, t.LEDGER), t.read_table(spark, sf001, t.TXS)
    rows = led.where("direction = 'output' AND revision = 0 AND address != '' AND txid != ''").dropDuplicates(["txid"]).orderBy("txid").limit(2).collect()
    GraphLog(spark, f"{tmp_path}/store").init_base(*[t.read_table(spark, sf001, name).limit(0) for name in (t.G_VERTICES, t.G_INPUTS, t.G_OUTPUTS)])
    txs.limit(0).write.parquet(f"{tmp_path}/txs")
    for row in rows:
        spark.createDataFrame([row], led.schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/ledger")
    project, calls = graph.project_batch, []

    def fails_once(*frames):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("made up for the test")
        return project(*frames)

    monkeypatch.setattr(graph, "project_batch", fails_once)
    run_graph_stream(spark, f"{tmp_path}/txs", f"{tmp_path}/ledger", f"{tmp_path}/store", f"{tmp_path}/state", f"{tmp_path}/checkpoint",
                     txs.schema, led.schema, max_failures=1)
    assert len(calls) > 1
    assert {r.src for r in GraphLog(spark, f"{tmp_path}/store").view("output_edge").collect()} == {f"tx:{r.txid}" for r in rows}
