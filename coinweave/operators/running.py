"""Running totals of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def with_running_total(df: DataFrame, by: list[str], slice_of: Column, order: str, value: str, total: str) -> DataFrame:
    """``df`` with ``total``: the sum of ``value`` over the rows of the same ``by`` up to this one by ``order``.

    ``slice_of`` numbers stretches of ``order``. Each slice is summed in a task of its own and starts from
    the total of the slices before it, so a group with a large share of all rows is spread. ``order`` must
    not repeat within a group.
    """
    kind = df.schema[value].dataType
    if isinstance(kind, DecimalType):
        kind = DecimalType(37, kind.scale)  # the sum of two has one digit more, and at 38 it would lose decimals
    sliced = df.withColumn("_slice", slice_of)
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*by, "_slice").agg(F.sum(value).alias("_sum"))
              .select(*by, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))
    within = Window.partitionBy(*by, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sliced.join(starts, [*by, "_slice"]).withColumn(total, F.col("_start").cast(kind) + F.sum(value).over(within).cast(kind))
            .drop("_slice", "_start"))
