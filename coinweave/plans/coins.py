"""A prepared store that answers questions about single addresses and transactions from a few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweave.functions.exprs import lower_dir
from coinweave.operators import ledger as L
from coinweave.operators.versions import final_table, valid_ledger
from coinweave.plans.common import valid
from coinweave.session import work_dir
from coinweave.sources import tables as t
from coinweave.sources.batches import BatchStore

COIN = ["address", "utxo_txid", "utxo_vout"]
NEEDED = ["block_height", "utxo_txid", "utxo_vout", "value"]
STORED = ("address string, direction string, txid string, hash string, block_hash string, block_height long, block_time long, "
          "utxo_txid string, utxo_vout long, source_index long, value decimal(20,8), revision long")
ROWS_PER_PART = 5_000_000


class CoinStore:
    """Ledger rows filed under everything they are about: their address, transaction and coin's transaction.

    Names are hashed to folders, and files are sorted by name. So a lookup opens the folders of its names
    only, and skips most row groups there by their bounds. A busy name fills several files.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = BatchStore(spark, path)

    def _parts(self) -> int:
        return self.files.read("layout").first()["parts"]

    def add(self, rows: DataFrame, parts: int | None = None) -> None:
        """Files ledger rows: all there are the first time, later only new ones. Repeated rows change nothing.

        ``parts`` is the number of folders, by default one for ROWS_PER_PART rows of the first time.
        """
        batch = max(self.files.committed(), default=-1) + 1
        if batch == 0:
            parts = parts or max(16, rows.count() * 3 // ROWS_PER_PART)
            self.files.write(self.spark.createDataFrame([(parts,)], "parts int"), "layout", batch)
        else:
            parts = self._parts()
        filed = (final_table(rows, t.LEDGER, NEEDED)
                 .withColumn("about", F.explode(F.array_distinct(F.array("address", "txid", "utxo_txid")))).withColumn("part", _part("about", parts)))
        self.files.write(filed.repartitionByRange("part", "about", "txid", "source_index"), "rows", batch, partition_by="part", sort_by=["about"])
        self.files.commit(batch)

    def about(self, names: DataFrame) -> DataFrame:
        """All stored versions of the rows that are about any of ``names`` (about)."""
        # The folders' numbers and two names are all that the driver gets.
        span = names.agg(F.collect_set(_part("about", self._parts())).alias("parts"), F.min("about").alias("low"), F.max("about").alias("high")).first()
        rows = self.files.read("rows", months=("part", span.parts))
        if rows is None:  # no ledger row was ever filed
            return self.spark.createDataFrame([], STORED)
        return rows.where(F.col("about").between(span.low, span.high)).join(names.distinct(), "about", "left_semi").drop("about", "part", "batch")

    def coins(self, addresses: list[str] = (), txids: list[str] = ()) -> DataFrame:
        """Every coin that belongs to one of ``addresses`` or was made or spent by one of ``txids``."""
        names = lambda values: self.spark.createDataFrame([(v,) for v in values], "about string")
        rows = self.about(names(addresses))
        if txids:
            # The coins that the transactions touch; all rows about these; then all versions of those rows.
            touched = self.about(names(txids)).select(*COIN).distinct()
            users = self.about(touched.select(F.col("utxo_txid").alias("about"))).join(touched, COIN, "left_semi")
            rows = rows.unionByName(self.about(users.select(F.col("txid").alias("about"))))
        found = coin_histories(valid_ledger(final_table(rows, t.LEDGER, NEEDED)))
        return found.where(F.col("address").isin(list(addresses)) | F.col("utxo_txid").isin(list(txids))
                           | F.coalesce(F.col("spent_txid").isin(list(txids)), F.lit(False)))


def _part(name: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(parts)).cast("int")


def coin_histories(rows: DataFrame) -> DataFrame:
    """Each credited coin of valid ledger rows: its value, when it was received, and where it was first spent."""
    is_credit = lower_dir() == "output"
    credit = F.struct("revision", (-F.col("block_height")).alias("h"), "value")
    debit = F.struct("block_height", "txid")
    return (rows.groupBy(*COIN).agg(F.max(F.when(is_credit, credit)).alias("c"), F.min(F.when(~is_credit, debit)).alias("d"))
            .where("c IS NOT NULL")
            .select(*COIN, "c.value", (-F.col("c.h")).alias("received_height"), F.col("d.txid").alias("spent_txid"), F.col("d.block_height").alias("spent_height")))


def lookup_coins(spark: SparkSession, root: str, addresses: list[str] | None = None, txids: list[str] = (), store_dir: str | None = None) -> DataFrame:
    """The coins of the given addresses (by default the five that received most) and transactions.

    ``store_dir`` names a store for this and later lookups; it is filled from the ledger if it is empty.
    """
    store = CoinStore(spark, store_dir or work_dir(spark, "coins"))
    if not store.files.committed():
        store.add(t.read_table(spark, root, t.LEDGER))
    if addresses is None:
        addresses = [r.address for r in L.high_value_movements(valid(spark, root), 1, 5).collect()]
    return store.coins(addresses, txids)
