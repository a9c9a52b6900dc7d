"""Running a Python function over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinweave.session import work_dir
from coinweave.sources.tables import read_table


ROWS_AT_ONCE = 1000


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of the folder ``root``."""
    return read_table(spark, root, name).select(*columns)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again: computed once, whatever uses it, and still
    there when executors are lost."""
    path = f"{work_dir(df.sparkSession, label)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """What is computed inside sends texts to Python a thousand at a time, which keeps both sides' buffers small."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(ROWS_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def append_columns(df: DataFrame, inputs: list[str], new: StructType,
                   compute: Callable[[], Callable[..., list[list]]]) -> DataFrame:
    """``df`` with the columns of ``new`` appended; input columns of the same names are replaced.

    ``compute()`` runs once per task and returns a function that gets the values of ``inputs`` as
    lists and returns one list per new column. Nothing is shuffled.
    """
    names = {f.name.lower() for f in new}
    kept = [c for c in df.columns if c.lower() not in names]
    # The inputs travel under positions, so they may be columns that the result replaces.
    source = df.select(*[F.col(f"`{c}`") for c in kept], *[F.col(f"`{c}`").alias(f"_input_{i}") for i, c in enumerate(inputs)
                                                           if c not in kept])
    at = [kept.index(c) if c in kept else source.columns.index(f"_input_{i}") for i, c in enumerate(inputs)]
    arrow_new = to_arrow_schema(new)
    n_kept = len(kept)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = compute()
        # Small slices, as their texts are Python objects all at once.
        for part in (whole.slice(first, ROWS_AT_ONCE) for whole in parts for first in range(0, whole.num_rows, ROWS_AT_ONCE)):
            made = function(*[part.column(i).to_pylist() for i in at])
            arrays = [pa.array(values, type=field.type) for values, field in zip(made, arrow_new)]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in range(n_kept)] + arrays,
                                             names=kept + [f.name for f in arrow_new])

    schema = StructType([f for f in source.schema.fields[:n_kept]] + new.fields)
    return source.mapInArrow(run, schema)
