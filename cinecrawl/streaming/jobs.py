"""Structured Streaming jobs over the page stream.

All jobs run with ``availableNow`` triggers against a checkpoint folder, so a
stopped job resumes where it left off, and write through ``foreachBatch``
with per-batch idempotent writes, so a replayed batch changes nothing.
Everything a job must remember lives in Spark's state store; a batch only writes what it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.functions.fields import score_value
from cinecrawl.functions.urls import genre_label, page_kind, title_id_of_href
from cinecrawl.operators import catalog as cat
from cinecrawl.operators import people, titles
from cinecrawl.operators.pages import extract_page_fields, is_usable, split_quarantine, with_page_class
from cinecrawl.schemas import CATALOG, MOVIE_COLUMNS, SCORE, SCORE_SUM
from cinecrawl.site import DEFAULT_SITE, Site
from cinecrawl.streaming.output import newest_rows, rocksdb_state, run_available, write_batches
from cinecrawl.streaming.state import FACTS, OWN, ListedTitle, RatedTitle, follow_titles, title_changes

FETCH_ORDER = ("fetched_at", "page_id")


def stream_page_quarantine(pages: DataFrame, location: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Divert unusable pages to ``quarantine/`` and pass the rest to ``clean/``, batch by batch."""
    spark = pages.sparkSession

    def write(batch: DataFrame, batch_id: int):
        quarantined, clean = split_quarantine(batch, site)
        quarantined.write.mode("overwrite").parquet(f"{location}/quarantine/batch_id={batch_id}")
        clean.write.mode("overwrite").parquet(f"{location}/clean/batch_id={batch_id}")

    run_available(pages.writeStream.foreachBatch(write), f"{location}/checkpoint")
    return spark.read.parquet(f"{location}/quarantine").select("page_id", "url", "http_status", "reason")


def stream_hourly_fetches(pages: DataFrame, location: str, lateness: str | None = None) -> DataFrame:
    """Hourly fetch, success and failure counts per page kind; late rows are counted too.

    With ``lateness`` set, a watermark bounds the state and rows later than it are dropped.
    """
    spark = pages.sparkSession
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    rows = pages.select("fetched_at", page_kind("url").alias("kind"), ok.alias("ok"))
    if lateness:
        rows = rows.withWatermark("fetched_at", lateness)
    counts = rows.groupBy(F.window("fetched_at", "1 hour").alias("w"), "kind").agg(
        F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("ok"), F.count_if(~F.col("ok")).alias("failed")
    ).select(F.col("w.start").alias("window_start"), "kind", "fetches", "ok", "failed")
    write = write_batches(f"{location}/hourly")
    run_available(counts.writeStream.outputMode("update").foreachBatch(write), f"{location}/checkpoint")
    return newest_rows(spark, f"{location}/hourly", ["window_start", "kind"]).select("window_start", "kind", "fetches", "ok", "failed")


def stream_dedupe_pages(pages: DataFrame, location: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """The chosen (earliest usable) fetch per page key, kept current as pages arrive.

    State is kept per (page key, URL): its earliest fetch and fetch count. The
    per-key result folds those rows, so distinct URLs need no distinct-count state.
    """
    spark = pages.sparkSession
    usable = with_page_class(pages, site).where(is_usable())
    per_url = usable.groupBy("page_key", "url").agg(
        F.min_by(F.struct("kind", "page_id", "fetched_at"), F.struct(*FETCH_ORDER)).alias("first"),
        F.count(F.lit(1)).alias("fetches"),
    )
    write = write_batches(f"{location}/per_url")
    run_available(per_url.writeStream.outputMode("update").foreachBatch(write), f"{location}/checkpoint")
    current = newest_rows(spark, f"{location}/per_url", ["page_key", "url"])
    chosen = current.groupBy("page_key").agg(
        F.min_by(F.struct("first.kind", "first.page_id", "url", "first.fetched_at"),
                 F.struct("first.fetched_at", "first.page_id")).alias("c"),
        F.sum("fetches").alias("fetches"),
        F.count(F.lit(1)).alias("distinct_urls"),
    )
    return chosen.select("page_key", "c.kind", "c.page_id", "c.url", "c.fetched_at", "fetches", "distinct_urls")


def _parsed_usable(pages: DataFrame, kinds, site: Site, earliest_only: bool = False) -> DataFrame:
    """Fields of the usable fetches of ``kinds``, parsed in the tasks that read them."""
    usable = with_page_class(pages, site).where(is_usable() & F.col("kind").isin(list(kinds)))
    usable = usable.select("page_id", "page_key", "kind", "url", "fetched_at", "html")
    return extract_page_fields(usable, earliest_only)


def stream_latest_ratings(pages: DataFrame, location: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Each title's rating at its latest rated fetch, upserted into a ratings table per batch."""
    spark = pages.sparkSession
    fields = _parsed_usable(pages, ("title",), site)
    rated = fields.select(
        F.col("page_key").alias("movie_id"), "page_id", "fetched_at", score_value("rating_text").alias("score")
    ).where(F.col("score").isNotNull())
    latest = rated.groupBy("movie_id").agg(
        F.max_by(F.struct("score", "fetched_at"), F.struct(*FETCH_ORDER)).alias("l")
    ).select("movie_id", "l.score", F.col("l.fetched_at").alias("seen_at"))
    write = write_batches(f"{location}/ratings")
    run_available(latest.writeStream.outputMode("update").foreachBatch(write), f"{location}/checkpoint")
    return newest_rows(spark, f"{location}/ratings", ["movie_id"]).select("movie_id", "score", "seen_at")


def _stated(fields: DataFrame, own: F.Column, others: F.Column) -> DataFrame:
    """What each parsed fetch states about titles: ``own`` by a title page, ``others`` by any other page."""
    about_itself = F.array(F.struct(F.col("page_key").alias("movie_id"), F.lit(OWN).alias("part"), own.alias("value")))
    return fields.select(
        "page_key", "page_id", F.unix_micros("fetched_at").alias("fetched"),
        F.when(F.col("kind") == "title", about_itself.cast(FACTS)).otherwise(others.cast(FACTS)).alias("facts"),
    )


def _about(movie_ids: F.Column, part: F.Column) -> F.Column:
    """The same fact about each distinct title of a list."""
    known = F.array_distinct(F.filter(movie_ids, lambda m: m.isNotNull()))
    return F.transform(known, lambda m: F.struct(m.alias("movie_id"), part.alias("part"), F.lit(None).cast("string").alias("value")))


def catalog_stream_ingest(pages: DataFrame, location: str, site: Site = DEFAULT_SITE) -> DataFrame:
    """Grow the movie catalog as pages arrive, in any order, surviving restarts.

    Each title's state holds its record and the genres it is listed under. A title page
    that arrives before its listing waits there. Per batch, titles whose record or genres
    changed are written, after stubs of the people they credit.
    """
    spark = pages.sparkSession
    fields = _parsed_usable(pages, ("title", "listing"), site, earliest_only=True)
    record = titles.title_record_columns()
    links = _about(F.transform("title_hrefs", lambda h: title_id_of_href(h)), F.to_json(F.array(genre_label("url"))))
    changes = title_changes(_stated(fields, F.to_json(F.struct(*record)), links))
    listed = follow_titles(changes, ListedTitle())

    def write(batch: DataFrame, batch_id: int):
        rows = _catalog_rows(batch).persist()
        stubs = titles.movie_credits(rows.where("listed")).select("role", "person_id").distinct()
        write_batches(f"{location}/person_stubs")(stubs, batch_id)
        write_batches(f"{location}/movies")(rows, batch_id)
        rows.unpersist()

    with rocksdb_state(spark):
        run_available(listed.writeStream.outputMode("append").foreachBatch(write), f"{location}/checkpoint")
    return _current_catalog(spark, location)


def _catalog_rows(listed: DataFrame) -> DataFrame:
    """Typed catalog rows of changed titles; ``listed`` is false for those not in the catalog (any more)."""
    fields = [f for f in CATALOG.fields if f.name not in ("movie_id", "genres")]
    record = F.from_json("record", ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields))
    rows = listed.select("movie_id", "genres", "listed", record.alias("r")).select("movie_id", "genres", "listed", "r.*")
    in_years = F.col("release_year").between(cat.CATALOG_FIRST_YEAR, cat.CATALOG_LAST_YEAR)
    return rows.select(*MOVIE_COLUMNS, (F.col("listed") & F.coalesce(in_years, F.lit(False))).alias("listed"))


def _current_catalog(spark: SparkSession, location: str) -> DataFrame:
    return newest_rows(spark, f"{location}/movies", ["movie_id"]).where("listed").select(*MOVIE_COLUMNS)


def catalog_stream_stubs(spark: SparkSession, location: str) -> DataFrame:
    """The person stubs of a catalog stream's current catalog: one per credited (role, person)."""
    credited = titles.movie_credits(_current_catalog(spark, location)).select("role", "person_id")
    stubs = spark.read.parquet(f"{location}/person_stubs").select("role", "person_id").distinct()
    return stubs.join(credited, ["role", "person_id"], "left_semi").select(
        "role", "person_id", F.lit("").alias("name"),
        F.lit(None).cast("bigint").alias("movie_num"), F.lit(None).cast("double").alias("avg_score"),
    )


def score_stream_update(pages: DataFrame, stored_movies: DataFrame, location: str,
                        site: Site = DEFAULT_SITE) -> DataFrame:
    """Keep every person's mean rating current as person and title pages arrive.

    Each title's state holds its rating and the people whose pages list it. A change to
    either is written as a change to those people's counts and sums, which add up to the
    scores. A (role, person, title) counts once however often its rating arrives, a
    later-arriving earlier fetch of a page replaces the chosen one, and an emptied
    filmography removes the score. ``stored_movies`` is read when the stream first starts.
    """
    spark = pages.sparkSession
    fields = _parsed_usable(pages, ("title", "person"), site, earliest_only=True)
    films = F.concat(*[
        _about(listed, F.concat(F.lit(f"{role}:"), F.col("page_key"))) for role, listed in people.listed_titles().items()
    ])
    changes = title_changes(_stated(fields, score_value("rating_text").cast("string"), films))
    stored = stored_movies.where(F.col("score") != -1).groupBy(F.col("id").alias("movie_id")).agg(
        F.max(F.col("score").cast(SCORE)).cast("string").alias("score")
    )
    counted = follow_titles(changes, RatedTitle(), stored)
    sums = [F.sum(c).alias(c) for c in ("listed", "rated", "tenths")]
    write = write_batches(f"{location}/score_changes", lambda batch: batch.groupBy("person").agg(*sums))
    with rocksdb_state(spark):
        run_available(counted.writeStream.outputMode("append").foreachBatch(write), f"{location}/checkpoint")

    total = spark.read.parquet(f"{location}/score_changes").groupBy("person").agg(*sums).where("listed > 0")
    score_sum = (F.col("tenths") / F.lit(10).cast("decimal(2,0)")).cast(SCORE_SUM)
    return total.select(
        F.substring_index("person", ":", 1).alias("role"), F.substring_index("person", ":", -1).alias("person_id"),
        F.col("rated").alias("movie_num"), score_sum.alias("score_sum"),
        F.when(F.col("rated") > 0, score_sum.cast("double") / F.col("rated")).alias("avg_score"),
    )
