"""The page stream: crawled pages arriving as Parquet (or JSON lines) files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinecrawl import schemas


def read_pages_stream(spark: SparkSession, folder: str, pattern: str = "crawl_pages*.parquet",
                      fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Pages as a stream with the fixed crawl schema, from what matches ``pattern`` in ``folder``.

    A match may be one file or a table folder of part files with any names.
    """
    reader = spark.readStream.schema(schemas.CRAWL_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(f"{folder.rstrip('/')}/{pattern}")
