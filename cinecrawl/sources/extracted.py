"""Extracted page fields kept once per crawl snapshot and shared by every job.

Parsing html is the one costly per-row step. Many jobs read the same crawl, so
its extracted fields are written once, partitioned by page kind, under the
session's checkpoint root and read back by every later job over the same
snapshot. The folder is named by a fingerprint of

* the input files (path, size and modification time of each), so new or
  rewritten crawl files give a new folder, and
* the extraction itself (its source code and parameters), so a change to the
  selectors or the site never reads fields made by older code.

Writers never replace a folder: each run writes its own ``run-<id>`` folder
under the fingerprint and readers take any run that finished (has
``_SUCCESS``). Two jobs starting together may both parse once; neither reads a
half-written table.
"""

from __future__ import annotations

import hashlib
import inspect
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions import fields as field_rules
from cinecrawl.functions import html_fields, urls
from cinecrawl.operators import pages as page_ops
from cinecrawl.session import checkpoint_root, short_scan_tasks, small_arrow_batches


def _files_digest(spark: SparkSession, path: str) -> str:
    """A digest of path, size and modification time of every data file under ``path``, listed by Spark itself."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return repr(files.agg(F.count(F.lit(1)), F.sum(one)).first()[:])


def _module_text(module) -> bytes:
    """A module's source, or its compiled file when no source ships with the package."""
    try:
        return inspect.getsource(module).encode("utf-8")
    except (OSError, TypeError):
        with open(module.__file__, "rb") as handle:
            return handle.read()


def _code_digest() -> str:
    digest = hashlib.sha256()
    for module in (html_fields, page_ops, urls, field_rules):
        digest.update(_module_text(module))
    return digest.hexdigest()


def fingerprint(spark: SparkSession, pages_path: str, *params) -> str:
    digest = hashlib.sha256()
    digest.update(_files_digest(spark, pages_path).encode("utf-8"))
    digest.update(_code_digest().encode("utf-8"))
    digest.update(repr(params).encode("utf-8"))
    return digest.hexdigest()[:32]


def _finished_run(spark: SparkSession, folder: str) -> str | None:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    runs = sorted(
        status.getPath().getName() for status in fs.listStatus(root)
        if status.getPath().getName().startswith("run-")
    )
    for run in runs:
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{folder}/{run}/_SUCCESS")):
            return f"{folder}/{run}"
    return None


def shared_table(spark: SparkSession, name: str, key: str, build, schema, partition_by=None) -> DataFrame:
    """The table ``build()`` (of ``schema``) for this ``key``: read if a finished copy exists, else written once.

    ``build`` is only called when no finished copy exists. Columns come back in
    ``schema``'s order (a partition column would otherwise move last).
    """
    folder = f"{checkpoint_root(spark)}/cinecrawl/{name}/{key}"
    done = _finished_run(spark, folder)
    if done is None:
        done = f"{folder}/run-{uuid.uuid4().hex[:12]}"
        writer = build().select(*schema.fieldNames()).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        with short_scan_tasks(spark), small_arrow_batches(spark):
            writer.parquet(done)
    return spark.read.schema(schema).parquet(done).select(*schema.fieldNames())


CHOSEN_KINDS = ("title", "person", "listing")
# The chosen-page fields: page_key first, then the extracted fields.
CHOSEN_SCHEMA = T.StructType(
    [page_ops.FIELDS_SCHEMA["page_key"]] + [f for f in page_ops.FIELDS_SCHEMA.fields if f.name != "page_key"]
)


def chosen_page_fields(spark: SparkSession, pages_path: str, pages: DataFrame, site, actor_prefixes) -> DataFrame:
    """Raw fields of the chosen fetch of every title, person and listing page (partitioned by kind)."""
    key = fingerprint(spark, pages_path, "chosen", site, tuple(actor_prefixes))
    return shared_table(
        spark, "chosen_fields", key,
        lambda: page_ops.parsed_pages(pages, site, CHOSEN_KINDS, actor_prefixes),
        CHOSEN_SCHEMA, partition_by="kind",
    )


def title_fetch_fields(spark: SparkSession, pages_path: str, pages: DataFrame, site) -> DataFrame:
    """Raw fields of every usable title fetch, not only the chosen one."""
    key = fingerprint(spark, pages_path, "title_fetches", site)
    return shared_table(
        spark, "title_fetch_fields", key,
        lambda: page_ops.parsed_fetches(pages, site, ("title",)), page_ops.FIELDS_SCHEMA,
    )


def listing_fetch_fields(spark: SparkSession, pages_path: str, pages: DataFrame, site) -> DataFrame:
    """Raw fields of every usable listing fetch, not only the chosen one."""
    key = fingerprint(spark, pages_path, "listing_fetches", site)
    return shared_table(
        spark, "listing_fetch_fields", key,
        lambda: page_ops.parsed_fetches(pages, site, ("listing",)), page_ops.FIELDS_SCHEMA,
    )


def person_fetch_fields(spark: SparkSession, pages_path: str, pages: DataFrame, site) -> DataFrame:
    """Raw fields of every usable person fetch, not only the chosen one."""
    key = fingerprint(spark, pages_path, "person_fetches", site)
    return shared_table(
        spark, "person_fetch_fields", key,
        lambda: page_ops.parsed_fetches(pages, site, ("person",)), page_ops.FIELDS_SCHEMA,
    )
