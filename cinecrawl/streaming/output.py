"""What streams write: one folder of rows per micro-batch, read back as one table.

A replayed batch writes its own folder again, so it changes nothing.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.session import RECOMMENDED_CONF, small_arrow_batches


def write_batches(location: str, prepare=lambda batch: batch):
    """A ``foreachBatch`` function that writes every batch, prepared, to its own folder."""

    def write(batch: DataFrame, batch_id: int):
        prepare(batch).write.mode("overwrite").parquet(f"{location}/batch_id={batch_id}")

    return write


def newest_rows(spark: SparkSession, location: str, keys) -> DataFrame:
    """The row of the latest batch for each key."""
    rows = spark.read.parquet(location)
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[f"v.{c}" for c in values])


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@contextmanager
def rocksdb_state(spark: SparkSession):
    """Start streams with the RocksDB state store, which steps with several states per key need."""
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, RECOMMENDED_CONF[STATE_PROVIDER])
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def run_available(stream_writer, checkpoint: str):
    """Run a stream over everything available now, then stop; resumes from ``checkpoint``."""
    with small_arrow_batches(SparkSession.active()):
        query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
