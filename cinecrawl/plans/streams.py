"""Streaming jobs run over everything in a folder, then read back.

Each call streams the folder's ``crawl_pages`` files through a fresh
checkpoint under the session's checkpoint root and returns the final table.
To resume a job instead, call :mod:`cinecrawl.streaming.jobs` with the same
``location`` again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinecrawl.session import fresh_dir
from cinecrawl.sources import tables
from cinecrawl.streaming import jobs
from cinecrawl.streaming.source import read_pages_stream


PAGE_FILES = "crawl_pages*.parquet"


def _stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_pages_stream(spark, base_dir, pattern=PAGE_FILES)


def stream_page_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages, diverting unusable ones to a quarantine table."""
    return jobs.stream_page_quarantine(_stream(spark, base_dir), fresh_dir(spark, "stream_page_quarantine"))


def stream_hourly_fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages into hourly fetch and failure counts per page kind."""
    return jobs.stream_hourly_fetches(_stream(spark, base_dir), fresh_dir(spark, "stream_hourly_fetches"))


def stream_dedupe_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages, keeping the earliest usable fetch per page current."""
    return jobs.stream_dedupe_pages(_stream(spark, base_dir), fresh_dir(spark, "stream_dedupe_pages"))


def stream_latest_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages, keeping each title's latest rating current."""
    return jobs.stream_latest_ratings(
        _stream(spark, base_dir), fresh_dir(spark, "stream_latest_ratings")
    )


def catalog_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages into the movie catalog (and person stubs)."""
    return jobs.catalog_stream_ingest(
        _stream(spark, base_dir), fresh_dir(spark, "catalog_stream_ingest")
    )


def score_stream_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the folder's pages into current person scores."""
    return jobs.score_stream_update(
        _stream(spark, base_dir), tables.read_stored_movies(spark, base_dir), fresh_dir(spark, "score_stream_update")
    )
