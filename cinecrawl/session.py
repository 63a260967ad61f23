"""Session settings and shared working folders.

Jobs that write snapshots, stream checkpoints or cut lineage put their files
under the cluster's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage. Only a local-mode session with no checkpoint folder
gets a private temporary one.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    # Broadcast only what adaptive execution has measured: static planning would
    # broadcast on file-size estimates, which understate decoded sizes.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "cinecrawl", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, broadcasts decided from measured sizes only, UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a private one only in local mode when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cinecrawl-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/cinecrawl/{label}-{uuid.uuid4().hex[:12]}"


LEAST_SCANS = "spark.sql.files.minPartitionNum"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str):
    """Run or start queries with ``key`` set to ``value``; what held before comes back after."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def short_scan_tasks(spark: SparkSession, tasks: int = 1000):
    """Cut the files read meanwhile into about ``tasks`` scan tasks, for steps that take long per row.

    By default a task reads up to 128 MB, however long its rows take. Spark makes no task for
    less than ``spark.sql.files.openCostInBytes`` and cuts no Parquet row group.
    """
    return _setting(spark, LEAST_SCANS, str(tasks))


def small_arrow_batches(spark: SparkSession, most_bytes: str = "4m"):
    """Hand rows to Python workers in batches of about ``most_bytes``, or of one longer row, for steps that read whole pages.

    By default a batch holds up to 10,000 rows or 64 MB, and a worker holds two at a time.
    """
    return _setting(spark, BATCH_BYTES, most_bytes)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back, which frees it from lineage and partitioning."""
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
