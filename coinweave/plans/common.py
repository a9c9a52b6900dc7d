"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.operators.versions import final_table, valid_ledger
from coinweave.sources import tables as t


def final(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Final rows of a stored table; with ``columns``, only those (and nothing wider) are read
    and carried through the deduplication."""
    return final_table(t.read_table(spark, root, table), table, columns)


def final_in_months(spark: SparkSession, root: str, table: str, months) -> DataFrame:
    """Final rows of a month-scoped read: the month filter is applied to the scan (partition
    pruning and Parquet row-group skipping), deduplicating within those months."""
    df = t.read_table(spark, root, table).where(F.col(t.MONTH_COLUMN[table]).isin(list(months)))
    return final_table(df, table)


def valid(spark: SparkSession, root: str) -> DataFrame:
    return valid_ledger(final(spark, root, t.LEDGER))


def scalar(df: DataFrame):
    """First column of a one-row aggregate, fetched to the driver (a single value)."""
    row = df.first()
    return None if row is None else row[0]
