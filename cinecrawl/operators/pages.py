"""Page-level jobs: classify, filter by host, quarantine, choose one fetch per page, extract fields.

Design notes for scale:

* Classification is pure column arithmetic on ``url``; ``html`` is never read
  by it, so Parquet column pruning keeps the scan light.
* ``dedupe_pages`` aggregates only the light columns. One page may hold a
  large share of all fetches; the aggregation is partial (map-side) first, so
  such a page costs one row per task before the shuffle.
* ``parsed_pages`` extracts fields from every usable fetch where it was
  scanned, then chooses one fetch per page over the compact fields. ``html``
  never crosses a shuffle; repeat fetches cost parse time instead.
* ``extract_page_fields`` is the single Python stage (Arrow batches); filter
  the kinds you need before it, as filters do not pass through it.
"""

from __future__ import annotations

import functools
import re

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinecrawl.functions import batches, html_fields
from cinecrawl.functions.urls import is_allowed_host, page_key, page_kind, url_host, url_path
from cinecrawl.site import DEFAULT_SITE, Site

# The helper modules travel with the task, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(html_fields)
cloudpickle.register_pickle_by_value(batches)

# Raw row ids on person pages, read from the raw text (comments and scripts included).
ACTOR_ROW_PREFIXES = ("actor",)
DIRECTOR_ROW_ID = r'id="director-(tt[0-9]+)"'


def row_id_pattern(prefixes) -> str:
    """``id="<prefix>-tt…"`` for any of ``prefixes``, capturing the title id."""
    alternatives = "|".join(re.escape(p) for p in prefixes)
    return rf'id="(?:{alternatives})-(tt[0-9]+)"'


def with_page_class(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Adds ``host``, ``kind``, ``page_key`` and ``allowed`` to each page row."""
    return (
        pages.withColumn("host", url_host("url"))
        .withColumn("kind", page_kind("url"))
        .withColumn("page_key", page_key("url", "kind"))
        .withColumn("allowed", is_allowed_host("host", site))
    )


def classify_pages(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row per fetch: its kind, the key of the page it shows, its host and whether it is allowed."""
    return with_page_class(pages.select("page_id", "url"), site).select(
        "page_id", "kind", "page_key", "host", "allowed"
    )


def allowed_host_pages(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Fetches from the site or one of its subdomains, columns unchanged."""
    return pages.where(is_allowed_host(url_host("url"), site))


def is_usable() -> F.Column:
    """Status 200, a body and an allowed host: a fetch the jobs can use."""
    return (F.col("http_status") == 200) & F.col("html").isNotNull() & F.col("allowed")


def usable_fetches(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Classified fetches with status 200, a body and an allowed host."""
    return with_page_class(pages, site).where(is_usable())


QUARANTINE_REASONS = ("bad_url", "foreign_host", "http_error", "no_body", "bad_id")


def quarantine_reason(site: Site = DEFAULT_SITE) -> F.Column:
    """The first failed check of a fetch, or NULL when it passes all of them."""
    host = url_host("url")
    path = url_path("url")
    under_id_path = path.rlike(r"^/(title|name)/")
    bad_id = under_id_path & (F.col("kind") == "other")
    return (
        F.when(host.isNull() | (host == ""), F.lit("bad_url"))
        .when(~is_allowed_host(host, site), F.lit("foreign_host"))
        .when(F.coalesce(F.col("http_status"), F.lit(-1)) != 200, F.lit("http_error"))
        .when(F.col("html").isNull() | (F.col("html") == ""), F.lit("no_body"))
        .when(F.coalesce(bad_id, F.lit(False)), F.lit("bad_id"))
    )


def split_quarantine(pages: DataFrame, site: Site = DEFAULT_SITE):
    """(quarantined rows with their reason, clean rows unchanged)."""
    flagged = pages.withColumn("kind", page_kind("url")).withColumn("reason", quarantine_reason(site))
    quarantined = flagged.where(F.col("reason").isNotNull()).select("page_id", "url", "http_status", "reason")
    clean = flagged.where(F.col("reason").isNull()).select(*pages.columns)
    return quarantined, clean


def page_quarantine(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Unusable fetches with the reason they were set aside."""
    return split_quarantine(pages, site)[0]


def dedupe_pages(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """One row per page key: its earliest usable fetch (ties: smaller page_id), with fetch counts."""
    usable = usable_fetches(pages.select("page_id", "url", "fetched_at", "http_status", "html"), site)
    light = usable.select("page_key", "kind", "page_id", "url", "fetched_at")
    chosen = light.groupBy("page_key").agg(
        F.min_by(
            F.struct("kind", "page_id", "url", "fetched_at"), F.struct("fetched_at", "page_id")
        ).alias("c"),
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct("url").alias("distinct_urls"),
    )
    return chosen.select(
        "page_key", "c.kind", "c.page_id", "c.url", "c.fetched_at", "fetches", "distinct_urls"
    )


PASSTHROUGH = (
    ("page_id", T.LongType()),
    ("page_key", T.StringType()),
    ("kind", T.StringType()),
    ("url", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("actor_row_ids", T.ArrayType(T.StringType())),
    ("director_row_ids", T.ArrayType(T.StringType())),
)
FIELDS_SCHEMA = T.StructType(
    [T.StructField(name, dtype) for name, dtype in PASSTHROUGH]
    + [T.StructField(name, T.StringType()) for name in html_fields.STRING_FIELDS]
    + [T.StructField(name, T.ArrayType(T.StringType())) for name in html_fields.LIST_FIELDS]
)


def extract_page_fields(pages_with_html: DataFrame, earliest_only: bool = False,
                        actor_prefixes=ACTOR_ROW_PREFIXES) -> DataFrame:
    """Raw fields of each page (``page_id, page_key, kind, url, fetched_at, html``).

    Row ids are matched on the raw text in the JVM; the structural selectors
    run in one Arrow-batched Python pass. ``html`` is not carried further.
    With ``earliest_only`` a fetch that is not the earliest of its page key
    within its Arrow batch is dropped before parsing; use it only when the
    earliest fetch per key is chosen afterwards. ``actor_prefixes`` names the
    row-id prefixes that count as acting credits (``actor`` only by default;
    add ``actress`` to count those rows too).
    """
    is_person = F.col("kind") == "person"
    empty = F.array().cast("array<string>")
    prepared = pages_with_html.select(
        "page_id", "page_key", "kind", "url", "fetched_at", "html",
        F.when(is_person, F.regexp_extract_all("html", F.lit(row_id_pattern(actor_prefixes)), F.lit(1)))
        .otherwise(empty).alias("actor_row_ids"),
        F.when(is_person, F.regexp_extract_all("html", F.lit(DIRECTOR_ROW_ID), F.lit(1)))
        .otherwise(empty).alias("director_row_ids"),
    )
    body = functools.partial(
        html_fields.extract_batches, passthrough=tuple(name for name, _ in PASSTHROUGH),
        earliest_only=earliest_only,
    )
    return prepared.mapInArrow(body, FIELDS_SCHEMA)


def choose_parsed(fields: DataFrame) -> DataFrame:
    """The parsed fields of the earliest fetch per page key (ties: smaller page_id).

    A partial aggregation keeps one row per key per task before the shuffle,
    so a page fetched very often costs one row per task, not one per fetch.
    """
    values = [c for c in fields.columns if c != "page_key"]
    chosen = fields.groupBy("page_key").agg(
        F.min_by(F.struct(*values), F.struct("fetched_at", "page_id")).alias("f")
    )
    return chosen.select("page_key", *[F.col(f"f.{c}").alias(c) for c in values])


def parsed_fetches(pages: DataFrame, site: Site = DEFAULT_SITE, kinds=("title", "person", "listing"),
                   earliest_only: bool = False, actor_prefixes=ACTOR_ROW_PREFIXES) -> DataFrame:
    """Raw fields of every usable fetch of the given kinds (no ``html``)."""
    usable = usable_fetches(pages, site).where(F.col("kind").isin(list(kinds)))
    usable = usable.select("page_id", "page_key", "kind", "url", "fetched_at", "html")
    return extract_page_fields(usable, earliest_only, actor_prefixes)


def parsed_pages(pages: DataFrame, site: Site = DEFAULT_SITE, kinds=("title", "person", "listing"),
                 actor_prefixes=ACTOR_ROW_PREFIXES) -> DataFrame:
    """Chosen pages of the given kinds with their raw fields (no ``html``).

    Repeat fetches are thinned inside the Python stage (earliest per key and
    batch) before parsing, then the earliest per key overall is chosen.
    """
    return choose_parsed(parsed_fetches(pages, site, kinds, earliest_only=True, actor_prefixes=actor_prefixes))
