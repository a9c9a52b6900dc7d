"""Column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(20, 8)
# Wide enough for any JSON amount before rounding to 8 places.
RAW_MONEY = T.DecimalType(38, 18)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch) -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(epoch) / 86400).cast("int"))


def utc_datetime(epoch) -> Column:
    return F.timestamp_seconds(col(epoch))


def utc_month(epoch) -> Column:
    """UTC ``YYYYMM`` of epoch seconds as an int."""
    d = utc_date(epoch)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def month_of_timestamp(ts) -> Column:
    return utc_month(F.unix_seconds(col(ts)))


def with_time_columns(df, epoch_col: str, prefix: str):
    """Adds ``<prefix>_datetime``, ``<prefix>_date`` and ``<prefix>_month`` from epoch seconds."""
    return (df.withColumn(f"{prefix}_datetime", utc_datetime(epoch_col))
              .withColumn(f"{prefix}_date", utc_date(epoch_col))
              .withColumn(f"{prefix}_month", utc_month(epoch_col)))


def to_money(c) -> Column:
    """Round a wide decimal half-even to 8 places: the stored money type."""
    return F.bround(col(c), 8).cast(MONEY)


def nonempty(c) -> Column:
    """True when a text column is neither null nor ''."""
    return col(c).isNotNull() & (col(c) != F.lit(""))


def is_blank(c) -> Column:
    return col(c).isNull() | (col(c) == F.lit(""))


def seeded_hash(c, seed: str) -> Column:
    """Lower-case hex MD5 of ``<text of c>|<seed>``: a repeatable sample order."""
    return F.md5(F.concat(col(c).cast("string"), F.lit("|" + str(seed))))


def lower_dir(c="direction") -> Column:
    return F.lower(col(c))


def as_text(c) -> Column:
    return col(c).cast("string")


def coins_double(c) -> Column:
    return col(c).cast("double")
