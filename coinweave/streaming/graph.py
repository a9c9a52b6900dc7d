"""Keep the graph store current from newly committed transactions and ledger rows.

The store is log-structured: a base snapshot plus one upsert folder per committed micro-batch;
a reader takes each transaction's rows from the latest batch that projected it. Each batch
re-projects only the transactions it touches, from every committed raw row of those
transactions, so later revisions and replays always land on the correct final rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.operators import graph_build as G
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.sources import tables as t
from coinweave.sources.batches import BatchStore

KINDS = {"tx_vertex": ["vid"], "input_edge": G.EDGE_ID, "output_edge": G.EDGE_ID}
TX_END = {"tx_vertex": "vid", "input_edge": "dst", "output_edge": "src"}  # the column that names the transaction


class GraphLog:
    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.dir = store_dir.rstrip("/")
        self.log = BatchStore(spark, f"{self.dir}/log")

    def init_base(self, vertices: DataFrame, in_edges: DataFrame, out_edges: DataFrame) -> None:
        for kind, df in (("tx_vertex", vertices), ("input_edge", in_edges), ("output_edge", out_edges)):
            df.write.mode("ignore").parquet(f"{self.dir}/base/{kind}")

    def view(self, kind: str) -> DataFrame:
        """Current rows: the last logged ones, and those of the base that no logged row stands for.

        A batch projects whole transactions. So what an earlier batch implied and the last one for the
        same transaction doesn't is superseded, and only the base can still hold it.
        """
        base, logged, ident = self.spark.read.parquet(f"{self.dir}/base/{kind}"), self.log.read(kind), KINDS[kind]
        if logged is None:
            return base
        last = logged.groupBy(TX_END[kind]).agg(F.max("batch").alias("batch"))
        if kind != "tx_vertex":  # transactions whose rows are all rejected now have no edges, but were projected
            last = self.log.read("projected").groupBy(F.concat(F.lit("tx:"), "txid").alias(TX_END[kind])).agg(F.max("batch").alias("batch"))
        current = logged.join(last, [TX_END[kind], "batch"], "left_semi").select(*base.columns)
        return current.unionByName(base.join(current.select(*ident), ident, "left_anti").select(*base.columns))

    def counts(self) -> DataFrame:
        out = None
        for kind in KINDS:
            c = self.view(kind).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), "rows")
            out = c if out is None else out.unionByName(c)
        return out


def project_batch(raw_txs: DataFrame, raw_ledger: DataFrame, touched: DataFrame) -> dict[str, DataFrame]:
    """Projection of the touched transactions (``touched``: txid) from all raw rows."""
    txs = final_table(raw_txs.join(touched, "txid", "left_semi"), t.TXS)
    led = final_table(raw_ledger.join(touched, "txid", "left_semi"), t.LEDGER)
    v = valid_ledger(led)
    vert = G.tx_vertices(txs).drop("month")
    ins = G.input_edges(v).drop("month")
    outs = G.output_edges(v).drop("month")
    return {"tx_vertex": vert, "input_edge": ins, "output_edge": outs, "rejected": G.rejected_ledger_rows(led), "projected": touched}


def _places(rows: DataFrame, month: str) -> DataFrame:
    return rows.select("txid", F.col(month).alias("month"))


def run_graph_stream(spark: SparkSession, txs_landing: str, ledger_landing: str, store_dir: str, state_dir: str,
                     checkpoint_dir: str, txs_schema, ledger_schema, max_files_per_trigger: int = 1,
                     max_failures: int = 0) -> DataFrame:
    """Follow landed transaction and ledger files (one query over both, tagged by kind),
    upsert each batch's projection into the graph log and quarantine rejected ledger rows.

    A batch whose projection fails is counted, and the next batch makes up for it; more than
    ``max_failures`` failures end the run, and the next run repeats the last batch. Returns (kind, rows) in the store after the run.
    """
    raw = BatchStore(spark, state_dir)
    graph = GraphLog(spark, store_dir)
    txs = (spark.readStream.schema(txs_schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(txs_landing)
           .select(F.lit("tx").alias("kind"), F.to_json(F.struct("*")).alias("row")))
    led = (spark.readStream.schema(ledger_schema).option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(ledger_landing).select(F.lit("ledger").alias("kind"), F.to_json(F.struct("*")).alias("row")))
    failures = []

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            new_txs = batch.where(F.col("kind") == "tx").select(F.from_json("row", txs_schema).alias("r")).select("r.*")
            new_led = batch.where(F.col("kind") == "ledger").select(F.from_json("row", ledger_schema).alias("r")).select("r.*")
            raw.write(new_txs, "txs", batch_id, partition_by="transaction_month")
            raw.write(new_led, "ledger", batch_id, partition_by="address_month")
            bt = raw.read_batch("txs", batch_id, new_txs)
            bl = raw.read_batch("ledger", batch_id, new_led)
            news = _places(bt, "transaction_month").unionByName(_places(bl, "address_month"))
            # What an earlier batch brought but failed to project is projected now.
            failed = sorted({*raw.committed()} - {*graph.log.committed(), batch_id})
            for name, month in (("txs", "transaction_month"), ("ledger", "address_month")):
                earlier = raw.read(name, below=batch_id) if failed else None
                if earlier is not None:
                    news = news.unionByName(_places(earlier.where(F.col("batch").isin(failed)), month))
            # Rows of one transaction share its block and so its month: earlier state is read
            # only for the months this batch touches (partition pruning), not the whole history.
            months = sorted(r[0] for r in news.select("month").distinct().collect())
            prev_t = raw.read("txs", below=batch_id, months=("transaction_month", months))
            prev_l = raw.read("ledger", below=batch_id, months=("address_month", months))
            all_t = bt if prev_t is None else prev_t.drop("batch").unionByName(bt)
            all_l = bl if prev_l is None else prev_l.drop("batch").unionByName(bl)
            touched = news.select("txid").distinct()
            try:
                frames = project_batch(all_t, all_l, touched)
                for kind, df in frames.items():
                    graph.log.write(df, kind, batch_id)
                graph.log.commit(batch_id)
            except Exception:
                failures.append(batch_id)
                if len(failures) > max_failures:
                    raise
            raw.commit(batch_id)
        finally:
            batch.unpersist()

    q = (txs.unionByName(led).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return graph.counts()
