"""Session construction and shared-folder handling.

Library jobs that write data or cut lineage use the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a private folder,
so tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", app: str = "coinweave", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes: UTC, AQE on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir``; falls back to the context's checkpoint folder. A local
    session with neither gets a fresh private folder; a cluster session must configure one.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        path = tempfile.mkdtemp(prefix="coinweave-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/coinweave/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, spark: SparkSession | None = None):
    """Reliable checkpoint (never a local one): cuts lineage in iterative jobs."""
    spark = spark or df.sparkSession
    shared_dir(spark)
    return df.checkpoint(eager=True)
