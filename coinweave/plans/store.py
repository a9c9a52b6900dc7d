"""Jobs that write: reports, graph CSV export and import, bulk graph builds, month compaction,
downstream rebuilds and the ingestion progress questions (completeness, resume height)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinweave.functions.exprs import MONEY
from coinweave.operators import graph_build as G
from coinweave.operators import ledger as L
from coinweave.operators import unfold as U
from coinweave.operators.versions import final_rows, final_table
from coinweave.plans.common import final, scalar, valid
from coinweave.plans.feed import load_feed_blocks
from coinweave.plans.ingest import ingest_feed
from coinweave.session import checkpointed, work_dir
from coinweave.sources import tables as t
from coinweave.sources.batches import BatchStore
from coinweave.sources.months import MonthStore

REPORT_SCHEMA = "level string, address_month int, block_height bigint, block_hash string, rows bigint, unique_addresses bigint"


# ------------------------------------------------------------------ reports


def address_report_rows(final_ledger: DataFrame) -> DataFrame:
    month = L.month_address_stats(final_ledger).select(
        F.lit("month").alias("level"), "address_month", F.lit(None).cast("bigint").alias("block_height"),
        F.lit(None).cast("string").alias("block_hash"), "rows", "unique_addresses")
    block = L.block_address_stats(final_ledger).select(F.lit("block").alias("level"), "address_month", "block_height",
                                                       "block_hash", "rows", "unique_addresses")
    return month.unionByName(block)


def write_report(df: DataFrame, path: str, fmt: str) -> None:
    """A CSV (a header line in every part file) or JSON-lines report folder."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.option("header", True).csv(path)
    else:
        w.json(path)


def month_address_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Monthly and per-block address statistics written as CSV and JSON lines; returns the rows
    read back from the CSV file (the JSON file holds the same rows)."""
    out_dir = out_dir or work_dir(spark, "address-report")
    rows = address_report_rows(final(spark, root, t.LEDGER))
    write_report(rows, f"{out_dir}/csv", "csv")
    back = spark.read.schema(REPORT_SCHEMA).option("header", True).csv(f"{out_dir}/csv")
    write_report(back, f"{out_dir}/json", "json")
    return back


# ------------------------------------------------------------------ graph CSV files

VERTEX_CSV = T.StructType([T.StructField(n, ty) for n, ty in
                           [(":VID", T.StringType()), ("txid", T.StringType()), ("hash", T.StringType()),
                            ("block_hash", T.StringType()), ("block_height", T.LongType()), ("block_time", T.LongType())]])
INPUT_CSV = T.StructType([T.StructField(n, ty) for n, ty in
                          [(":SRC", T.StringType()), (":DST", T.StringType()), (":RANK", T.LongType()),
                           ("txid", T.StringType()), ("input_index", T.LongType()), ("utxo_txid", T.StringType()),
                           ("utxo_vout", T.LongType()), ("value", T.DoubleType())]])
OUTPUT_CSV = T.StructType([T.StructField(n, ty) for n, ty in
                           [(":SRC", T.StringType()), (":DST", T.StringType()), (":RANK", T.LongType()),
                            ("utxo_txid", T.StringType()), ("utxo_vout", T.LongType()), ("value", T.DoubleType())]])
GRAPH_FILES = {"tx_vertices": VERTEX_CSV, "input_to_tx": INPUT_CSV, "tx_to_output": OUTPUT_CSV}


def lean_graph(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three lean graph frames with a ``month`` column, in export column order."""
    v = valid(spark, root)
    vert = G.tx_vertices(final(spark, root, t.TXS, ["txid", "hash", "block_hash", "block_height", "block_time", "transaction_month"])).select(
        F.col("vid").alias(":VID"), "txid", "hash", "block_hash", "block_height", "block_time", "month")
    ins = G.input_edges(v).select(F.col("src").alias(":SRC"), F.col("dst").alias(":DST"), F.col("rank").alias(":RANK"),
                                  "txid", "input_index", "utxo_txid", "utxo_vout", "value", "month")
    outs = G.output_edges(v).select(F.col("src").alias(":SRC"), F.col("dst").alias(":DST"), F.col("rank").alias(":RANK"),
                                    "utxo_txid", "utxo_vout", "value", "month")
    return {"tx_vertices": vert, "input_to_tx": ins, "tx_to_output": outs}


def export_graph_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``<out>/month=<YYYYMM>/file=<name>/part-*.csv`` with a header line in every part
    file, for every month from the lowest to the highest present, the three file types side by
    side. Amounts are in fixed 8-place notation, nulls are empty fields. Each file type is one
    distributed write (appending its ``file=`` folders); months without rows get a header-only
    file. Returns (month, file, rows) read back.
    """
    out_dir = out_dir or work_dir(spark, "graph-csv")
    frames = lean_graph(spark, root)
    bounds = (frames["tx_vertices"].select("month").unionByName(frames["input_to_tx"].select("month"))
              .unionByName(frames["tx_to_output"].select("month")).agg(F.min("month"), F.max("month")).first())
    if bounds[0] is None:
        return spark.createDataFrame([], "month int, file string, rows bigint")
    all_months = _month_range(int(bounds[0]), int(bounds[1]))
    for name, df in frames.items():
        cols = [c for c in df.columns if c != "month"]
        body = df.select(*[F.col(c).cast(MONEY).cast("string").alias(c) if c == "value" else F.col(c) for c in cols],
                         "month", F.lit(name).alias("file"))
        (body.sortWithinPartitions("month", cols[0]).write.mode("append").partitionBy("month", "file")
         .option("header", True).option("emptyValue", "").csv(out_dir))
    present = {(m, f) for m, f in csv_grid(spark, out_dir).collect()}
    for name, df in frames.items():
        header = ",".join(c for c in df.columns if c != "month") + "\n"
        for m in all_months:
            if (m, name) not in present:
                _write_text(spark, f"{out_dir}/month={m}/file={name}/part-00000-header-only.csv", header)
    return graph_csv_counts(spark, out_dir)


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through the cluster file system (a header-only CSV)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_graph_csv(spark: SparkSession, csv_dir: str, name: str, from_month: int | None = None,
                   to_month: int | None = None) -> DataFrame:
    """One exported file type, typed by position from the declared schema (no inference),
    with its ``month``."""
    df = (spark.read.schema(T.StructType([*GRAPH_FILES[name], T.StructField("month", T.IntegerType()), T.StructField("file", T.StringType())]))
          .option("header", True).option("basePath", csv_dir).csv(f"{csv_dir}/month=*/file={name}"))
    if from_month is not None:
        df = df.where(F.col("month").between(from_month, to_month))
    return df.drop("file")


def csv_grid(spark: SparkSession, csv_dir: str, from_month=None, to_month=None) -> DataFrame:
    """(month, file) of every exported file folder, header-only ones included, from a listing
    of the partition folders (metadata only; a few folders per month)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{csv_dir}/month=*/file=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    grid = []
    for st in fs.globStatus(pattern) or []:
        f = st.getPath()
        m = int(f.getParent().getName().split("=", 1)[1])
        if from_month is None or from_month <= m <= to_month:
            grid.append((m, f.getName().split("=", 1)[1]))
    return spark.createDataFrame(grid, "month int, file string")


def graph_csv_counts(spark: SparkSession, csv_dir: str, from_month=None, to_month=None) -> DataFrame:
    counts = None
    for name in GRAPH_FILES:
        c = (read_graph_csv(spark, csv_dir, name, from_month, to_month).groupBy("month")
             .agg(F.count(F.lit(1)).alias("rows")).select("month", F.lit(name).alias("file"), "rows"))
        counts = c if counts is None else counts.unionByName(c)
    return _with_month_grid(csv_grid(spark, csv_dir, from_month, to_month), counts)


def _with_month_grid(grid: DataFrame, counts: DataFrame) -> DataFrame:
    return (grid.join(counts, ["month", "file"], "left")
            .select("month", "file", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def _month_range(lo: int, hi: int) -> list[int]:
    out, y, m = [], lo // 100, lo % 100
    while y * 100 + m <= hi:
        out.append(y * 100 + m)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def import_graph_csv(spark: SparkSession, root: str, csv_dir: str | None = None, from_month: int | None = None,
                     to_month: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Load exported graph CSV files into typed graph tables (Parquet, by month).

    Without ``csv_dir`` the lean graph of ``root`` is exported first, as its stand-in input.
    """
    if csv_dir is None:
        csv_dir = work_dir(spark, "graph-csv")
        export_graph_csv(spark, root, csv_dir)
    out_dir = out_dir or work_dir(spark, "graph-import")
    for name in GRAPH_FILES:
        df = read_graph_csv(spark, csv_dir, name, from_month, to_month)
        renamed = df.toDF(*[c.lstrip(":").lower() if c.startswith(":") else c for c in df.columns])
        renamed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{out_dir}/{name}")
    out = None
    for name in GRAPH_FILES:
        c = (spark.read.parquet(f"{out_dir}/{name}").groupBy("month").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.col("month").cast("int").alias("month"), F.lit(name).alias("file"), "rows"))
        out = c if out is None else out.unionByName(c)
    # Months with a header-only file load zero rows.
    return _with_month_grid(csv_grid(spark, csv_dir, from_month, to_month), out)


# ------------------------------------------------------------------ bulk graph build


def _months_between(first: int, last: int) -> list[int]:
    return [m for m in range(first, last + 1) if 1 <= m % 100 <= 12]


def bulk_build_graph(spark: SparkSession, root: str, graph_dir: str | None = None, from_month: int | None = None,
                     to_month: int | None = None, reset: bool = False) -> DataFrame:
    """Rebuild the lean graph for a month range in the ``MonthStore`` at ``graph_dir``.

    Each month's vertices and edges are replaced, also by nothing if the month has none any more;
    other months stay, or become empty with ``reset``. Rows are laid out by vertex id or edge source
    for traversal joins. Returns (month, kind, rows) written."""
    store = MonthStore(spark, graph_dir or work_dir(spark, "graph"))
    if from_month is None or to_month is None:
        raw = (t.read_table(spark, root, t.TXS).select(F.col("transaction_month").alias("month"))
               .unionByName(t.read_table(spark, root, t.LEDGER).select(F.col("address_month").alias("month"))))
        lowest, highest = raw.agg(F.min("month"), F.max("month")).first()
        from_month = from_month if from_month is not None else lowest
        to_month = to_month if to_month is not None else highest
    months = [] if from_month is None or to_month is None else _months_between(int(from_month), int(to_month))
    v = checkpointed(valid(spark, root).select("address", "direction", "txid", "source_index", "utxo_txid", "utxo_vout", "value",
                                               "address_month", "revision", "block_height"))
    frames = {"tx_vertex": (G.tx_vertices(final(spark, root, t.TXS, ["txid", "hash", "block_hash", "block_height", "block_time", "transaction_month"])), ["vid"]),
              "input_edge": (G.input_edges(v), ["src", "rank", "dst"]), "output_edge": (G.output_edges(v), ["src", "rank", "dst"])}
    dropped = sorted({m for kind in frames for m in store.months(kind)} - set(months)) if reset else []
    store.replace({kind: (df.where(F.col("month").isin(months)), "month", order) for kind, (df, order) in frames.items()}, months + dropped)
    out = None
    for kind, (df, _) in frames.items():
        c = (store.read(kind, df.schema).where(F.col("month").isin(months))
             .groupBy(F.col("month").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("rows"))
             .select("month", F.lit(kind).alias("kind"), "rows"))
        out = c if out is None else out.unionByName(c)
    return out


# ------------------------------------------------------------------ compaction and rebuild


def compacted_ledger(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """The stored ledger: months that were compacted into ``out_dir`` come from there, others from ``root``."""
    store, raw = MonthStore(spark, out_dir), t.read_table(spark, root, t.LEDGER)
    done = store.months(t.LEDGER)
    if not done:
        return raw
    return raw.where(~F.coalesce(F.col("address_month").isin(done), F.lit(False))).unionByName(store.read(t.LEDGER, raw.schema))


def compact_months(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replace each month of the ledger with its final rows, all months in one pass.

    The months go to the ``MonthStore`` at ``out_dir``, which switches them over together once they are
    written; ``compacted_ledger`` reads them. Months compacted before are taken from there, so another
    run changes nothing. Rows without a month are left where they are.
    """
    out_dir = out_dir or work_dir(spark, "compacted-ledger")
    rows = compacted_ledger(spark, root, out_dir).where(F.col("address_month").isNotNull())
    per_month = rows.groupBy(F.col("address_month").cast("int").alias("address_month"))
    before = checkpointed(per_month.agg(F.count(F.lit(1)).alias("rows_before")))
    store = MonthStore(spark, out_dir)
    kept = final_rows(rows, [*t.TABLE_KEYS[t.LEDGER], "address_month"])
    store.replace({t.LEDGER: (kept, "address_month", ["address", "txid"])}, [r.address_month for r in before.collect()])
    after = (store.read(t.LEDGER, rows.schema).groupBy(F.col("address_month").cast("int").alias("address_month"))
             .agg(F.count(F.lit(1)).alias("rows_after")))
    return before.join(after, "address_month", "left").select("address_month", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after"))



def rebuild_downstream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Discard and recompute transactions, inputs, outputs and the ledger from stored nested
    blocks. The stored block headers keep no transactions, so the nested blocks come from an
    ingest of the feed (its staged blocks); the four derived tables are then rebuilt from them
    with overwrite. Returns (table, month, rows) of the rebuilt tables."""
    out_dir = out_dir or work_dir(spark, "rebuild")
    ingest_feed(t.read_table(spark, root, t.FEED), f"{out_dir}/ingest")
    staged = BatchStore(spark, f"{out_dir}/ingest").read("staged_blocks")
    txs = U.transactions(staged.drop("batch"))
    ins, outs = U.inputs(txs), U.outputs(txs)
    rebuilt = {"transactions": (U.stored_transactions(txs), "transaction_month"), "inputs": (ins, "input_month"),
               "outputs": (outs, "output_month"), "addresses": (U.address_ledger(ins, outs), "address_month")}
    out = None
    for name, (df, month) in rebuilt.items():
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(month).parquet(f"{out_dir}/{name}")
        c = (spark.read.parquet(f"{out_dir}/{name}").groupBy(F.col(month).cast("int").alias("month"))
             .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "month", "rows"))
        out = c if out is None else out.unionByName(c)
    return out


# ------------------------------------------------------------------ ingestion progress


def _feed_ntx_by_height(spark, root) -> DataFrame:
    """Feed blocks' nTx per height (the greater hash when two share a height)."""
    fb = load_feed_blocks(spark, root).select("height", "hash", "nTx")
    return fb.groupBy("height").agg(F.max(F.struct("hash", "nTx")).alias("_b")).select("height", F.col("_b.nTx").alias("ntx"))


def block_completeness(spark: SparkSession, root: str) -> DataFrame:
    exp = _feed_ntx_by_height(spark, root)
    have = (final(spark, root, t.TXS, ["block_height", "txid"]).groupBy(F.col("block_height").alias("height"))
            .agg(F.count_distinct("txid").alias("existing")))
    j = exp.join(have, "height", "left").select("height", F.col("ntx").alias("expected"),
                                                F.coalesce("existing", F.lit(0)).alias("existing"))
    return j.select("height", "expected", "existing", (F.col("expected") - F.col("existing")).alias("missing"),
                    ((F.col("expected") > 0) & (F.col("existing") == F.col("expected"))).alias("complete"))


def resume_height(spark: SparkSession, root: str, explicit_start: int | None = None) -> DataFrame:
    """Explicit start; else 0 for empty tables; else tip + 1 when the tip block is complete,
    else the tip (its transactions are re-ingested and deduplicated)."""
    one = spark.range(1)
    if explicit_start is not None:
        return one.select(F.lit(explicit_start).cast("bigint").alias("resume_height"))
    blocks = t.read_table(spark, root, t.BLOCKS)
    tip = scalar(blocks.agg(F.max("height")))
    if tip is None:
        return one.select(F.lit(0).cast("bigint").alias("resume_height"))
    feed_ntx = scalar(_feed_ntx_by_height(spark, root).where(F.col("height") == tip).select("ntx"))
    expected = feed_ntx if feed_ntx is not None else scalar(blocks.where(F.col("height") == tip).agg(F.max("nTx")))
    existing = scalar(final(spark, root, t.TXS, ["block_height", "txid"]).where(F.col("block_height") == tip).agg(F.count_distinct("txid")))
    complete = expected is not None and expected > 0 and existing == expected
    return one.select(F.lit(tip + 1 if complete else tip).cast("bigint").alias("resume_height"))


# ------------------------------------------------------------------ fetching from a node


def read_block_range(spark: SparkSession, fetch, start: int, stop: int, batch_size: int = 10,
                     dry_run: bool = False) -> DataFrame:
    """Fetch heights ``start..stop`` (inclusive) with ``fetch(height) -> JSON text``.

    Heights are split into ``batch_size`` chunks fetched in parallel by the executors
    (``mapInPandas``); a failed fetch is recorded, and only heights below the lowest failure are
    kept, so the result is always a gap-free prefix of the range. A dry run only counts.
    Returns ``height, body`` rows (or one ``blocks`` count row for a dry run).
    """
    import pandas as pd

    heights = spark.range(start, stop + 1).withColumnRenamed("id", "height")
    if dry_run:
        return heights.agg(F.count(F.lit(1)).alias("blocks"))

    def run(batches):
        for pdf in batches:
            bodies, errors = [], []
            for h in pdf["height"].tolist():
                try:
                    bodies.append(fetch(int(h)))
                    errors.append(None)
                except Exception as exc:  # a failed fetch ends the range at this height
                    bodies.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"height": pdf["height"], "body": bodies, "error": errors})

    n_parts = max(1, (stop - start + batch_size) // batch_size)
    got = heights.repartitionByRange(n_parts, "height").mapInPandas(run, "height long, body string, error string")
    # Fetched once: the result is materialised before the first failure is looked up, so the
    # node is not asked twice and both steps see the same answers.
    got = checkpointed(got)
    first_bad = got.where(F.col("error").isNotNull()).agg(F.min("height").alias("_bad"))
    bad = scalar(first_bad)
    kept = got if bad is None else got.where(F.col("height") < bad)
    return kept.select("height", "body")


def read_block_range_from_feed(spark: SparkSession, root: str, start: int | None = None,
                               stop: int | None = None) -> DataFrame:
    """The same fetch served by the stored feed instead of a live node: heights
    ``start..stop`` (default: the feed's lowest to highest valid height) joined to the valid
    feed blocks; a height the feed cannot serve is a failed fetch, and only heights below the
    lowest failure are kept. Returns ``height, hash, body``."""
    from coinweave.sources import feed as FD

    parsed = FD.parse_feed(t.read_table(spark, root, t.FEED))
    ok = parsed.where(F.col("reason").isNull()).select(F.col("b.height").alias("height"), F.col("b.hash").alias("hash"),
                                                        "fetched_at", "fetch_id")
    one = (ok.groupBy("height").agg(F.max(F.struct("hash", "fetched_at", "fetch_id")).alias("_w"))
           .select("height", F.col("_w.hash").alias("hash"), F.col("_w.fetch_id").alias("fetch_id")))
    if start is None or stop is None:
        lo, hi = one.agg(F.min("height"), F.max("height")).first()
        if lo is None:
            return spark.createDataFrame([], "height long, hash string, body string")
        start = lo if start is None else start
        stop = hi if stop is None else stop
    got = spark.range(start, stop + 1).withColumnRenamed("id", "height").join(one, "height", "left")
    bad = scalar(got.where(F.col("hash").isNull()).agg(F.min("height")))
    kept = got if bad is None else got.where(F.col("height") < bad)
    feed = t.read_table(spark, root, t.FEED).select("fetch_id", "body")
    return kept.join(feed, "fetch_id").select("height", "hash", "body")
