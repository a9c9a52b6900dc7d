"""Final rows of versioned tables.

Stored tables are append-only: replays add exact copies and re-ingests add higher revisions.
The final rows keep one row per table key: the highest ``revision``; among rows tied on key
and revision, the greatest by the remaining columns compared in table order, null lowest.
This is one shuffle on the (fine-grained, skew-free) table key followed by a per-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir
from coinweave.sources.tables import DERIVED_FROM, TABLE_KEYS


def final_rows(df: DataFrame, keys: list[str], columns: list[str] | None = None,
               derived: dict[str, str] | None = None) -> DataFrame:
    """One row per ``keys``: highest revision, then greatest remaining columns, null lowest.

    Expressed as ``max(struct(revision, <other columns in table order>))`` per key: struct
    ordering compares field by field with null lowest, which is exactly the rule. The
    aggregate runs partially before the shuffle, so exact replays collapse map-side.

    With ``columns`` only those are returned, and the struct stops at the last of them in table
    order: rows tied on that prefix agree on every returned column, so the values are the same
    as under the full comparison while wide columns further right (scripts, raw hex) never
    enter the shuffle. ``derived`` maps columns computed from another column of the same row
    (calendar columns from the block time); they are compared as their source column.
    """
    derived = derived or {}
    rest = [c for c in df.columns if c not in keys and c != "revision"]
    if columns is not None:
        wanted = [c for c in columns if c not in keys and c != "revision"]
        anchors = {derived.get(c, c) for c in wanted}
        last = max((rest.index(c) for c in anchors if c in rest), default=-1)
        prefix = rest[:last + 1]
        rest = prefix + [c for c in wanted if c not in prefix]
        out = [c for c in df.columns if c in keys or c == "revision" or c in rest]
    else:
        out = df.columns
    # Written as SQL expression text: one call builds the whole struct, which keeps plan
    # construction cheap for wide tables.
    fields = ", ".join(f"`{c}`" for c in ["revision"] + rest)
    win = df.groupBy(*keys).agg(F.expr(f"max(struct({fields}))").alias("_final"))
    return win.selectExpr(*[f"`{c}`" if c in keys else f"_final.`{c}` AS `{c}`" for c in out])


def final_table(df: DataFrame, table: str, columns: list[str] | None = None) -> DataFrame:
    return final_rows(df, TABLE_KEYS[table], columns, DERIVED_FROM.get(table))


def valid_ledger(final_ledger: DataFrame) -> DataFrame:
    """Final ledger rows whose direction, lower-cased, is exactly 'input' or 'output'."""
    return final_ledger.where(lower_dir().isin("input", "output"))


def credits(valid: DataFrame) -> DataFrame:
    return valid.where(lower_dir() == "output")


def debits(valid: DataFrame) -> DataFrame:
    return valid.where(lower_dir() == "input")


def block_at_height(blocks: DataFrame) -> DataFrame:
    """The block standing at each height: highest revision, then smallest hash.

    Returns every column of the chosen row; one row per height.
    """
    w = Window.partitionBy("height").orderBy(F.col("revision").desc(), F.col("hash").asc())
    return blocks.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
