"""Batch readers for the crawl and the stored catalog, always with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinecrawl import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, schema, fmt: str = "parquet") -> DataFrame:
    """``<name>.parquet`` (or the JSON-lines folder ``<name>``) under ``base_dir`` with a fixed schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(table_path(base_dir, name))
    if fmt == "json":
        return spark.read.schema(schema).json(f"{base_dir.rstrip('/')}/{name}")
    raise ValueError(f"unsupported table format: {fmt}")


def read_pages(spark: SparkSession, base_dir: str, fmt: str = "parquet", name: str = "crawl_pages") -> DataFrame:
    """Crawled pages ``(page_id, url, fetched_at, http_status, html)`` from Parquet or JSON lines."""
    return read_table(spark, base_dir, name, schemas.CRAWL_PAGES, fmt)


def read_stored_movies(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "stored_movies", schemas.STORED_MOVIES, fmt)


def read_stored_actors(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "stored_actors", schemas.STORED_PEOPLE, fmt)


def read_stored_directors(spark: SparkSession, base_dir: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, base_dir, "stored_directors", schemas.STORED_PEOPLE, fmt)


def read_genre_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "genre_ranges", schemas.GENRE_RANGES)


def read_genre_cursors(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "genre_cursors", schemas.GENRE_CURSORS)
