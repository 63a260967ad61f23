"""Extracted fields are shared across jobs over the same crawl and never reused across different crawls."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.operators import pages as page_ops
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.session import LEAST_SCANS
from cinecrawl.sources import extracted, tables
from tests.compare import _norm


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def test_shared_fields_equal_direct_parse(spark, small_dir):
    shared = CrawlInputs(spark, small_dir).fields
    direct = page_ops.parsed_pages(tables.read_pages(spark, small_dir))
    assert shared.columns == direct.columns
    assert rows_of(shared) == rows_of(direct)


def test_second_job_reads_the_same_folder(spark, small_dir):
    first = CrawlInputs(spark, small_dir, kinds=("title",)).fields
    second = CrawlInputs(spark, small_dir, kinds=("person",)).fields
    files = lambda df: {os.path.dirname(os.path.dirname(f)) for f in df.inputFiles()}
    assert files(first) == files(second)
    assert {r.kind for r in first.select("kind").distinct().collect()} == {"title"}


def test_new_crawl_files_give_a_new_table(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "crawl_pages.parquet"))
    folder = tmp_path / "crawl"
    (folder / "crawl_pages.parquet").mkdir(parents=True)
    pq.write_table(table.slice(0, table.num_rows // 2), folder / "crawl_pages.parquet" / "part-1.parquet")
    path = str(folder / "crawl_pages.parquet")
    before = extracted.fingerprint(spark, path, "chosen")
    pq.write_table(table.slice(table.num_rows // 2), folder / "crawl_pages.parquet" / "part-2.parquet")
    after = extracted.fingerprint(spark, path, "chosen")
    assert before != after
    assert extracted.fingerprint(spark, path, "chosen", ("actor", "actress")) != after
    grown = CrawlInputs(spark, str(folder)).fields
    assert rows_of(grown) == rows_of(page_ops.parsed_pages(tables.read_pages(spark, small_dir)))


def test_chosen_pages_equal_dedupe(spark, small_dir):
    chosen = CrawlInputs(spark, small_dir).chosen
    direct = page_ops.dedupe_pages(tables.read_pages(spark, small_dir)).where(
        "kind IN ('title', 'person', 'listing')"
    ).select(*chosen.columns)
    assert rows_of(chosen) == rows_of(direct)


def test_a_shared_table_is_built_in_short_tasks(spark, tmp_path):
    path = str(tmp_path / "rows.parquet")
    pq.write_table(pa.table({"n": list(range(40_000))}), path, row_group_size=1000)
    spark.conf.set("spark.sql.files.openCostInBytes", "4096")
    try:
        table = extracted.shared_table(
            spark, "short_tasks", tmp_path.name,
            lambda: spark.read.parquet(path).where("n >= 0").select(F.spark_partition_id().alias("task")),
            T.StructType([T.StructField("task", T.IntegerType())]),
        )
        assert table.count() == 40_000
        assert table.groupBy("task").count().agg(F.max("count")).first()[0] <= 2000
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert spark.conf.get(LEAST_SCANS, None) is None
