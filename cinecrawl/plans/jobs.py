"""Runnable jobs. Each takes a session and the folder holding the input tables.

Jobs that produce a table to keep (the catalog, refreshed person tables,
quarantined pages) write it to a new folder under the session's checkpoint
root and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinecrawl.functions.urls import person_id_of_href, title_id_of_href
from cinecrawl.operators import catalog as cat
from cinecrawl.operators import (
    breaks, effects, expected, graph, history, link_rank, listings, pages, people, recovery, reports, scores, staleness,
    titles,
)
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.schemas import STORED_PEOPLE
from cinecrawl.session import fresh_dir, materialize
from cinecrawl.sources import sinks, tables

DEFAULT_SOURCE_ACTOR = "nm0501271"


# ---- pages -----------------------------------------------------------------

def classify_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label each fetch by kind and page key; stored partitioned by kind."""
    classified = pages.classify_pages(tables.read_pages(spark, base_dir))
    return sinks.write_snapshot(classified, fresh_dir(spark, "classified_pages"), partition_by="kind")


def allowed_host_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetches from the film site or one of its subdomains; everything else is not the site's content."""
    return pages.allowed_host_pages(tables.read_pages(spark, base_dir))


def dedupe_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The earliest usable fetch per page, with how often and under how many URLs the page was fetched."""
    return pages.dedupe_pages(tables.read_pages(spark, base_dir))


def page_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set aside unusable fetches with a reason; the rest go on unchanged to a clean table."""
    quarantined, clean = pages.split_quarantine(tables.read_pages(spark, base_dir))
    out = fresh_dir(spark, "page_quarantine")
    sinks.write_snapshot(clean, f"{out}/clean")
    return sinks.write_snapshot(quarantined, f"{out}/quarantine")


def extraction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page kind and field, how many chosen pages lack a usable value: where the selectors miss."""
    crawl = CrawlInputs(spark, base_dir)
    listing_pages = crawl.fields.where(F.col("kind") == "listing").select(F.col("page_id").alias("listing_page_id"))
    return reports.extraction_report(crawl.titles, crawl.profiles, crawl.films, crawl.links, listing_pages)


def extraction_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The days on which a field began or ceased to be missing more often: a sign of changed markup."""
    return breaks.extraction_breaks(CrawlInputs(spark, base_dir).all_fetches)


def refetch_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: fetches, successful fetches, distinct bodies and the time span, to tune how often to recrawl."""
    return reports.refetch_stats(tables.read_pages(spark, base_dir))


def crawl_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and page kind: fetches, successes, failures and body characters."""
    return reports.crawl_daily_volume(tables.read_pages(spark, base_dir))


def duplicate_bodies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Usable fetches whose body repeats an earlier usable fetch of the same page, with that original."""
    return reports.duplicate_bodies(tables.read_pages(spark, base_dir))


def late_arrivals(spark: SparkSession, base_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Rows fetched more than ``allowance_seconds`` before a row that arrived earlier in the file."""
    crawl = tables.read_pages(spark, base_dir).select(
        "page_id", "url", "fetched_at",
        F.col("_metadata.file_name").alias("arrival_file"), F.col("_metadata.row_index").alias("arrival_row"),
    )
    return reports.late_arrivals(crawl, allowance_seconds)


def crawl_health_daily(spark: SparkSession, base_dir: str, allowance_seconds: int = 3600) -> DataFrame:
    """Per crawl day: fetches and the shares of usable, repeated-body and late rows."""
    return reports.crawl_health_daily(tables.read_pages(spark, base_dir), late_arrivals(spark, base_dir, allowance_seconds))


def url_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles and people fetched under more than one URL form, with those forms."""
    return reports.url_variants(tables.read_pages(spark, base_dir))


def most_fetched_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty pages fetched most often and their share of all rows, a sign of crawl loops."""
    return reports.most_fetched_pages(tables.read_pages(spark, base_dir))


def approx_daily_distinct_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct pages per UTC day and kind (HyperLogLog, 1% standard error)."""
    return reports.approx_daily_distinct_pages(tables.read_pages(spark, base_dir))


# ---- titles and listings ---------------------------------------------------

def title_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed movie record per chosen title page, any year; a bad field is NULL and spoils nothing else."""
    return titles.title_extract(CrawlInputs(spark, base_dir, kinds=("title",)).fields)


def title_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating of every chosen title page, NULL when absent or not a plain number."""
    return titles.title_ratings(CrawlInputs(spark, base_dir, kinds=("title",)).fields)


def movie_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every extracted movie's billed director and first three actors, one row per credit."""
    return titles.movie_credits(titles.title_extract(CrawlInputs(spark, base_dir, kinds=("title",)).fields))


def movies_in_years(spark: SparkSession, base_dir: str, first: int = 2000, last: int = 2019) -> DataFrame:
    """Extracted movies released 2000-2019; a missing or malformed year is dropped."""
    extracted = titles.title_extract(CrawlInputs(spark, base_dir, kinds=("title",)).fields)
    return titles.movies_in_years(extracted, first, last)


def co_director_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose director block links several people, of whom the catalog keeps only the first."""
    return titles.co_director_titles(CrawlInputs(spark, base_dir, kinds=("title",)).fields)


def listing_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every title link on the chosen listing pages, in page order, with the listing's genre."""
    return CrawlInputs(spark, base_dir, kinds=("listing",)).links


def next_page_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chosen listing page's next-page link: one edge of its listing chain."""
    return CrawlInputs(spark, base_dir, kinds=("listing",)).edges


def movie_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sorted genres under which each title was listed, and how many listing pages link it."""
    return listings.movie_genres(CrawlInputs(spark, base_dir, kinds=("listing",)).links)


def resolve_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing links joined by title id to the fetched title page, carrying the listing's genre."""
    crawl = CrawlInputs(spark, base_dir, kinds=("listing",))
    return listings.resolve_links(crawl.links, crawl.chosen)


def offset_seed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing URLs to start from, one per page index of each genre's range (offset 50 i + 1)."""
    return listings.offset_seed_urls(tables.read_genre_ranges(spark, base_dir))


def cursor_seed_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing URLs to start from, one per opaque genre cursor."""
    return listings.cursor_seed_urls(tables.read_genre_cursors(spark, base_dir))


def pagination_reach(spark: SparkSession, base_dir: str, max_depth: int | None = None) -> DataFrame:
    """Every fetched listing page reachable from the seed URLs by next links, with its smallest depth."""
    crawl = CrawlInputs(spark, base_dir, kinds=("listing",))
    seeds = listings.offset_seed_urls(tables.read_genre_ranges(spark, base_dir)).select("url").unionByName(
        listings.cursor_seed_urls(tables.read_genre_cursors(spark, base_dir)).select("url")
    )
    return listings.pagination_reach(seeds, crawl.chosen, crawl.edges, max_depth)


def listing_chain_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing chain head: pages reached and the last page, NULL when the chain ends in a cycle."""
    crawl = CrawlInputs(spark, base_dir, kinds=("listing",))
    return listings.listing_chain_lengths(crawl.chosen, crawl.edges)


def dead_title_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked titles with fetches but no usable one: their statuses and the linking genres."""
    crawl = CrawlInputs(spark, base_dir, kinds=("listing",))
    fetches = pages.with_page_class(crawl.pages.select("page_id", "url", "http_status", "html")).where(
        F.col("kind") == "title"
    )
    per_title = fetches.groupBy(F.col("page_key").alias("movie_id")).agg(
        F.count_if(pages.is_usable()).alias("usable"),
        F.sort_array(F.collect_set("http_status")).alias("statuses"),
    ).where(F.col("usable") == 0)
    genres = crawl.links.groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    return genres.join(per_title, "movie_id").select("movie_id", "statuses", "genres")


def unlisted_title_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched title pages that no listing page links to."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return crawl.titles.join(crawl.links.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "page_id", "release_year"
    )


# ---- the catalog -----------------------------------------------------------

def movie_catalog_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The movie catalog from listing and title pages, written with one stub per credited person."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    catalog = materialize(crawl.catalog)
    stubs = titles.movie_credits(catalog).select("role", "person_id").distinct().select(
        "role", "person_id", F.lit("").alias("name"),
        F.lit(None).cast("bigint").alias("movie_num"), F.lit(None).cast("double").alias("avg_score"),
    )
    movies, _ = sinks.write_catalog(catalog, stubs, fresh_dir(spark, "movie_catalog"))
    return movies


def catalog_to_store_layout(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog in the store's layout and sentinels; stub person rows are written first."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    catalog = materialize(crawl.catalog)
    stubs = titles.movie_credits(catalog).select("role", F.col("person_id").alias("id")).distinct().select(
        "role", "id", F.lit("").alias("actor_name"), F.lit(None).cast("double").alias("actor_score"),
        F.lit(None).cast("string").alias("actor_total_score"), F.lit(None).cast("int").alias("movie_num"),
    )
    movies, _ = sinks.write_catalog(cat.to_store_layout(catalog), stubs, fresh_dir(spark, "store_layout"))
    return movies


def catalog_export_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog in the store's layout written as JSON lines, stub person rows first; returns the movies."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    catalog = materialize(crawl.catalog)
    stubs = titles.movie_credits(catalog).select("role", F.col("person_id").alias("id")).distinct().select(
        "role", "id", F.lit("").alias("actor_name"), F.lit(None).cast("double").alias("actor_score"),
        F.lit(None).cast("string").alias("actor_total_score"), F.lit(None).cast("int").alias("movie_num"),
    )
    movies, _ = sinks.write_catalog(cat.to_store_layout(catalog), stubs, fresh_dir(spark, "catalog_json"), fmt="json")
    return movies


def read_stored_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored movie table in the catalog layout, its sentinels turned into NULL."""
    return cat.read_stored_catalog(tables.read_stored_movies(spark, base_dir))


def insert_new_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog movies not in the stored movie table yet; for stored ids the stored row wins."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return cat.insert_new_movies(crawl.catalog, crawl.stored_movies)


def _upsert_catalog(crawl: CrawlInputs, out: str, previous: str | None = None, all_credits: bool = False) -> DataFrame:
    """Write the stubs of newly credited people and the merged movie table to ``out``; returns the movies.

    Credits of movies added now count, or with ``all_credits`` those of every movie in the crawl's catalog.
    """
    catalog = materialize(crawl.catalog)
    stored_movies, stored_people = crawl.stored_movies, crawl.stored_people
    if previous is not None:
        stored_movies = crawl.spark.read.parquet(f"{previous.rstrip('/')}/movies")
        earlier_stubs = crawl.spark.read.parquet(f"{previous.rstrip('/')}/people").select(
            "role", F.col("person_id").alias("id")
        )
        stored_people = stored_people.select("role", "id").unionByName(earlier_stubs)
    table = cat.catalog_upsert(stored_movies, catalog)
    crediting = catalog if all_credits else cat.insert_new_movies(catalog, stored_movies)
    stubs = people.person_stubs(titles.movie_credits(crediting), stored_people)
    return sinks.write_catalog(table, stubs, out)[0]


def catalog_upsert(spark: SparkSession, base_dir: str, previous: str | None = None) -> DataFrame:
    """Merge the crawl's catalog into a new snapshot of the stored movie table, with stubs for new credits.

    ``previous``: the output folder of an earlier upsert; its movie table (with
    genres) replaces the stored one and its stubs count as stored people.
    """
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return _upsert_catalog(crawl, fresh_dir(spark, "catalog_upsert"), previous)


def stored_movies_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored movies with each column brought up to the latest fetch that shows it; nothing known is lost.

    Stubs for credited people without a stored row are written before the new movie snapshot.
    """
    crawl = CrawlInputs(spark, base_dir)
    movies = materialize(history.refresh_stored_movies(crawl.stored_movies, titles.title_records(crawl.title_fetches)))
    credits = titles.movie_credits(movies.withColumnRenamed("id", "movie_id"))
    stubs = people.person_stubs(credits, crawl.stored_people)
    return sinks.write_catalog(movies, stubs, fresh_dir(spark, "stored_movies_refresh"))[0]


def title_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each title's record that its page showed, with the period it was valid."""
    return history.title_versions(titles.title_records(CrawlInputs(spark, base_dir).title_fetches))


def title_staleness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each title's record changes and how likely it is out of date, to refetch where it pays."""
    return staleness.title_staleness(titles.title_records(CrawlInputs(spark, base_dir).title_fetches))


def orphan_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored movie credits whose person has no row in that role's stored table."""
    return cat.orphan_credits(
        tables.read_stored_movies(spark, base_dir),
        tables.read_stored_actors(spark, base_dir),
        tables.read_stored_directors(spark, base_dir),
    )


def catalog_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per title, whether it is new, only stored, the same or changed against the store, and which fields changed."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return cat.catalog_diff(crawl.catalog, cat.read_stored_catalog(crawl.stored_movies))


def _merged_people(crawl: CrawlInputs) -> DataFrame:
    fresh = scores.uncounted(crawl.stored_people, None, scores.observations(crawl.resolved))
    return scores.merge_scores(crawl.stored_people, fresh, crawl.profiles)


def movie_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each catalog movie with its director's and three actors' names, counts and means."""
    crawl = CrawlInputs(spark, base_dir)
    return cat.movie_features(crawl.catalog, _merged_people(crawl))


def recover_title_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title records read without fixed selectors, from where stored titles show their values.

    The report on where each field stands in each layout is written beside the records.
    """
    crawl = CrawlInputs(spark, base_dir)
    records, report = recovery.recover_titles(crawl.pages, crawl.stored_movies)
    folder = fresh_dir(spark, "recovered_titles")
    sinks.write_snapshot(report, f"{folder}/layouts")
    return sinks.write_snapshot(records, f"{folder}/titles")


def title_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each field of a title stands in each page layout, and how often it matches the stored movies."""
    crawl = CrawlInputs(spark, base_dir)
    return recovery.recover_titles(crawl.pages, crawl.stored_movies)[1]


def expected_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rating to expect of each catalog movie from its features and people, beside the one it has."""
    return expected.expected_ratings(CrawlInputs(spark, base_dir).catalog)


# ---- people and scores -----------------------------------------------------

def person_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each director and actor adds to their titles' ratings, apart from the people they work with."""
    return effects.person_effects(CrawlInputs(spark, base_dir).titles)


def person_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each chosen person page's id and displayed name, as shown."""
    return CrawlInputs(spark, base_dir, kinds=("person",)).profiles


def actor_filmography(spark: SparkSession, base_dir: str, actor_prefixes=("actor",)) -> DataFrame:
    """Titles of each actor page in page order; ``actor_prefixes`` picks the row ids that count."""
    crawl = CrawlInputs(spark, base_dir, kinds=("person",), actor_prefixes=actor_prefixes)
    return people.actor_filmography(crawl.fields)


def director_filmography(spark: SparkSession, base_dir: str, prefer: str = "links") -> DataFrame:
    """Titles of each director page in page order: the director block's links, else its row ids."""
    return people.director_filmography(CrawlInputs(spark, base_dir, kinds=("person",)).fields, prefer)


def people_with_filmography(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person pages with a non-empty filmography for a role; only these are named and scored."""
    crawl = CrawlInputs(spark, base_dir, kinds=("person",))
    return people.people_with_filmography(crawl.profiles, crawl.films)


def pending_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored people not scored yet (actors with no or zero titles, directors with none), with their page URL."""
    stored = people.stored_people(tables.read_stored_actors(spark, base_dir), tables.read_stored_directors(spark, base_dir))
    return people.pending_people(stored)


def person_stubs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unscored stub per person credited on the catalog who has no stored row yet."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return people.person_stubs(titles.movie_credits(crawl.catalog), crawl.stored_people)


def resolve_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each filmography entry with its rating: the store's when it has one, else the title page's."""
    return CrawlInputs(spark, base_dir, kinds=("title", "person")).resolved


def missing_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filmography titles with no stored rating and no fetched page: the title pages still to fetch."""
    crawl = CrawlInputs(spark, base_dir, kinds=("person",))
    return scores.missing_titles(crawl.films, crawl.stored_movies, crawl.chosen)


def person_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean rating per person and role over the distinct rated titles of their filmography."""
    return scores.person_scores(CrawlInputs(spark, base_dir, kinds=("title", "person")).resolved)


def score_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's rated titles' ratings as one text in page order, in the store's list format."""
    return scores.score_history(CrawlInputs(spark, base_dir, kinds=("title", "person")).resolved)


def filmography_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and role, how many filmography titles were rated from the store, from pages, or not at all."""
    return reports.filmography_coverage(CrawlInputs(spark, base_dir, kinds=("title", "person")).resolved)


def merge_scores(spark: SparkSession, base_dir: str, previous: str | None = None) -> DataFrame:
    """Fold this crawl's ratings into stored person state; writes the people snapshot and the counted log.

    With ``previous`` (the output folder of an earlier merge) the merge continues from
    that merge's ``people`` and log instead of the stored tables, so a title counted
    then is not counted again. Each merge writes only the ratings it counts
    (``counted``) and a list of the folders that make up the log so far (``log``).
    """
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"))
    people_now, seen, log = crawl.stored_people, None, []
    if previous is not None:
        earlier = spark.read.parquet(f"{previous.rstrip('/')}/people")
        people_now = earlier.select(
            "role", F.col("person_id").alias("id"), F.col("name").alias("actor_name"),
            F.col("avg_score").alias("actor_score"), F.lit(None).cast("string").alias("actor_total_score"),
            F.col("movie_num").cast("int").alias("movie_num"),
        )
        log = [row["folder"] for row in spark.read.parquet(f"{previous.rstrip('/')}/log").collect()]
        seen = spark.read.parquet(*log)
    out = fresh_dir(spark, "merge_scores")
    fresh = sinks.write_snapshot(scores.uncounted(people_now, seen, scores.observations(crawl.resolved)), f"{out}/counted")
    sinks.write_snapshot(spark.createDataFrame([(f,) for f in [*log, f"{out}/counted"]], "folder string"), f"{out}/log")
    return sinks.write_snapshot(scores.merge_scores(people_now, fresh, crawl.profiles), f"{out}/people")


def history_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """The total, token count and zero-token count of each stored rating list, to load the store's layout."""
    stored = people.stored_people(tables.read_stored_actors(spark, base_dir), tables.read_stored_directors(spark, base_dir))
    return scores.history_totals(stored)


def stored_people_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored scored person rows whose name, list, count or mean disagree, with the first failed check."""
    stored = people.stored_people(tables.read_stored_actors(spark, base_dir), tables.read_stored_directors(spark, base_dir))
    return scores.stored_people_audit(stored)


def person_name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored people whose page now shows another name."""
    crawl = CrawlInputs(spark, base_dir, kinds=("person",))
    return reports.person_name_changes(crawl.stored_people, crawl.profiles)


def stored_score_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored person means that disagree with a recompute from this crawl's filmographies."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"))
    return reports.stored_score_drift(crawl.stored_people, scores.person_scores(crawl.resolved))


def genre_person_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each person's mean rating over the catalog movies billing them, per genre."""
    return reports.genre_person_scores(_catalog(spark, base_dir))


def top_people(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty best-scored people per role with at least three rated titles."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"))
    return reports.top_people(scores.person_scores(crawl.resolved), crawl.profiles)


def person_credit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per person and role: catalog billings, filmography length, and billings missing from the filmography."""
    crawl = CrawlInputs(spark, base_dir)
    return reports.person_credit_counts(crawl.catalog, crawl.films, crawl.profiles)


def _refresh(crawl: CrawlInputs, role: str, out: str, previous: str | None = None,
             upserted: str | None = None) -> DataFrame:
    """Score one role's pending people and write the new person table and the titles still to fetch.

    ``previous`` replaces the stored person table; ``upserted`` replaces the stored
    movies and adds the stubs of newly credited people.
    """
    stored = crawl.stored_actors if role == "actor" else crawl.stored_directors
    stored_movies = crawl.stored_movies
    if previous is not None:
        stored = crawl.spark.read.schema(STORED_PEOPLE).parquet(f"{previous.rstrip('/')}/stored_{role}s")
    if upserted is not None:
        stored_movies = crawl.spark.read.parquet(f"{upserted.rstrip('/')}/movies")
        stubs = crawl.spark.read.parquet(f"{upserted.rstrip('/')}/people").where(F.col("role") == role)
        stored = cat.insert_new(stored, people.stubs_to_store_layout(stubs), "id")
    films = crawl.films.where(F.col("role") == role)
    pending = stored.where(people.pending_filter(F.lit(role))).select(F.col("id").alias("person_id"))
    pending_films = films.join(pending, "person_id", "left_semi")
    resolved = scores.resolve_scores(pending_films, stored_movies, crawl.ratings)
    refreshed = cat.refresh_people(stored, role, scores.distinct_titles(resolved), crawl.profiles)
    sinks.write_snapshot(scores.missing_titles(pending_films, stored_movies, crawl.chosen), f"{out}/to_fetch_{role}s")
    return sinks.write_snapshot(refreshed, f"{out}/stored_{role}s")


def _refresh_both(crawl: CrawlInputs, out: str, previous: str | None, upserted: str | None = None) -> DataFrame:
    tables_out = [
        _refresh(crawl, role, out, previous, upserted).select(F.lit(role).alias("role"), "*") for role in people.ROLES
    ]
    return tables_out[0].unionByName(tables_out[1])


def actor_score_refresh(spark: SparkSession, base_dir: str, previous: str | None = None,
                        upserted: str | None = None, actor_prefixes=("actor",)) -> DataFrame:
    """Score pending actors from their pages; a new stored_actors snapshot plus the titles still to fetch.

    ``previous``: the output folder of an earlier refresh, whose snapshot replaces the stored table.
    ``upserted``: the output folder of a catalog upsert, whose movies and newly credited people are used.
    ``actor_prefixes``: the filmography rows that count as acting.
    """
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"), actor_prefixes=actor_prefixes)
    return _refresh(crawl, "actor", fresh_dir(spark, "actor_score_refresh"), previous, upserted)


def director_score_refresh(spark: SparkSession, base_dir: str, previous: str | None = None,
                           upserted: str | None = None, prefer: str = "links") -> DataFrame:
    """Score pending directors from their pages; a new stored_directors snapshot.

    ``previous`` and ``upserted``: as in :func:`actor_score_refresh`.
    ``prefer``: the title list taken first, ``links`` or ``row_ids``.
    """
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"), prefer=prefer)
    return _refresh(crawl, "director", fresh_dir(spark, "director_score_refresh"), previous, upserted)


def score_refresh_by_rows(spark: SparkSession, base_dir: str, actor_prefixes=("actor", "actress"),
                          prefer: str = "row_ids", previous: str | None = None) -> DataFrame:
    """Score pending people of both roles from their own filmography rows, actresses included."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "person"), actor_prefixes=actor_prefixes, prefer=prefer)
    return _refresh_both(crawl, fresh_dir(spark, "score_refresh_by_rows"), previous)


def crawl_to_scores(spark: SparkSession, base_dir: str, previous: str | None = None) -> DataFrame:
    """From crawl to scores: add new movies and their people to the store, then score everyone pending.

    Returns both person tables. The output folder also holds ``catalog`` (``movies`` and the
    stubs in ``people``); given as ``previous`` to a later run, it takes the store's place.
    """
    crawl = CrawlInputs(spark, base_dir)
    if previous is not None:
        previous = previous.rstrip("/")
        earlier = [spark.read.schema(STORED_PEOPLE).parquet(f"{previous}/stored_{role}s") for role in people.ROLES]
        crawl.stored_actors, crawl.stored_directors = earlier
        crawl.stored_movies = spark.read.parquet(f"{previous}/catalog/movies")
    out = fresh_dir(spark, "crawl_to_scores")
    _upsert_catalog(crawl, f"{out}/catalog", all_credits=True)
    return _refresh_both(crawl, out, previous, f"{out}/catalog")


def crawl_frontier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything still to fetch, each URL once with its most pressing reason."""
    crawl = CrawlInputs(spark, base_dir, kinds=("person", "listing"))
    site = crawl.site
    titles_to_fetch = scores.missing_titles(crawl.films, crawl.stored_movies, crawl.chosen).select(
        "url", F.lit("title").alias("reason"), F.lit(0).alias("priority")
    )
    person_pages = crawl.chosen.where(F.col("kind") == "person").select(F.col("page_key").alias("person_id"))
    people_to_fetch = people.pending_people(crawl.stored_people, site).join(
        person_pages, "person_id", "left_anti"
    ).select("url", F.lit("person").alias("reason"), F.lit(1).alias("priority"))
    listing_urls = crawl.chosen.where(F.col("kind") == "listing").select(F.col("url").alias("next_url"))
    listings_to_fetch = crawl.edges.join(listing_urls, "next_url", "left_anti").select(
        F.col("next_url").alias("url"), F.lit("listing").alias("reason"), F.lit(2).alias("priority")
    )
    frontier = titles_to_fetch.unionByName(people_to_fetch).unionByName(listings_to_fetch)
    return frontier.groupBy("url").agg(F.min_by("reason", "priority").alias("reason"))


def frontier_priority(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything still to fetch with its rank in the crawl's link graph, to fetch first what matters most."""
    crawl = CrawlInputs(spark, base_dir)
    node = F.when(F.col("reason") == "title", title_id_of_href("url")).when(
        F.col("reason") == "person", person_id_of_href("url")
    )
    frontier = materialize(crawl_frontier(spark, base_dir).withColumn("node", F.coalesce(node, "url")))
    links = link_rank.page_links(
        crawl.chosen.where(F.col("kind") == "listing"), crawl.links, crawl.edges, titles.movie_credits(crawl.titles), crawl.films
    )
    return frontier.join(link_rank.link_ranks(materialize(links), frontier), "node").select("url", "reason", "rank")


# ---- graphs and catalog reports --------------------------------------------

def _catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return CrawlInputs(spark, base_dir, kinds=("title", "listing")).catalog


def co_star_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of actors billed together on at least two catalog movies."""
    return graph.co_star_pairs(_catalog(spark, base_dir))


def co_star_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each billed actor's connected group of co-billed actors (smallest id) and its size."""
    return graph.co_star_components(materialize(_catalog(spark, base_dir)))


def co_star_distance(spark: SparkSession, base_dir: str, source: str = DEFAULT_SOURCE_ACTOR) -> DataFrame:
    """Shared-billing hops from one actor to every actor reachable from them."""
    return graph.co_star_distance(materialize(_catalog(spark, base_dir)), source)


def director_actor_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors and the actors they bill on at least two catalog movies, with those movies' mean rating."""
    return graph.director_actor_pairs(_catalog(spark, base_dir))


def genre_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many movies are listed under both genres of each pair."""
    return graph.genre_pairs(listings.movie_genres(CrawlInputs(spark, base_dir, kinds=("listing",)).links))


def genre_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: catalog movies, rated movies, mean rating and runtime, first and last year."""
    return reports.genre_summary(_catalog(spark, base_dir))


def year_genre_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog movies and mean rating per release year and genre."""
    return reports.year_genre_counts(_catalog(spark, base_dir))


def top_movies_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-rated catalog movies of each genre (ties by title id)."""
    return reports.top_movies_per_genre(_catalog(spark, base_dir))


def top_grossing_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-grossing catalog movies of each release year."""
    return reports.top_grossing_movies(_catalog(spark, base_dir))


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate rating quartiles per genre (values that occur, within 1% in rank)."""
    return reports.approx_score_quantiles(_catalog(spark, base_dir))


def approx_people_per_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct credited people per genre and role (HyperLogLog)."""
    return reports.approx_people_per_genre(_catalog(spark, base_dir))


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per genre: listing pages, links, linked titles, and how many of those were fetched and are in range."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return reports.listing_coverage(crawl.links, crawl.titles)


def rating_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles whose rating changed between fetches: first, last, lowest and highest rating."""
    return reports.rating_drift(CrawlInputs(spark, base_dir).fetch_ratings)


def title_rating_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per catalog title: stored, chosen-page and latest-page ratings side by side, and which one is used."""
    crawl = CrawlInputs(spark, base_dir, kinds=("title", "listing"))
    return reports.title_rating_sources(crawl.catalog, crawl.stored_movies, crawl.fetch_ratings)


def listing_page_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing pages whose linked titles changed between fetches, with the titles added and removed."""
    return reports.listing_page_drift(CrawlInputs(spark, base_dir).listing_fetches)


def stale_stored_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored movies whose rating differs from the latest crawled rating."""
    crawl = CrawlInputs(spark, base_dir)
    return reports.stale_stored_ratings(crawl.stored_movies, crawl.fetch_ratings)


__all__ = sorted(
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
)
