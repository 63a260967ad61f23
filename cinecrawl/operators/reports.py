"""Reports over the catalog and the crawl: genre and year profiles, top-k lists, crawl health.

Top-k lists use ``row_number() <= k`` windows; Spark plans these with a
partial per-partition group limit before the shuffle, so a large genre or
year never sorts all of its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinecrawl.functions.urls import page_kind, title_id_of_href
from cinecrawl.operators.pages import is_usable, with_page_class
from cinecrawl.operators.titles import movie_credits
from cinecrawl.site import DEFAULT_SITE, Site

GROSS_AMOUNT = r"\A\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\z"


def _mean(c: str) -> F.Column:
    """Mean of the non-NULL values: exact sum cast to double over the count."""
    return F.sum(c).cast("double") / F.nullif(F.count(c), F.lit(0))


def utc_day(ts) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(F.col(ts), F.current_timezone()))


def by_genre(catalog: DataFrame) -> DataFrame:
    """Catalog rows once per genre of the movie."""
    return catalog.select("*", F.explode("genres").alias("genre"))


def genre_summary(catalog: DataFrame) -> DataFrame:
    """Per genre: movies, rated movies, mean rating and runtime, first and last year."""
    return by_genre(catalog).groupBy("genre").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("score").alias("rated"),
        _mean("score").alias("avg_score"),
        F.avg("runtime").cast("double").alias("avg_runtime"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def year_genre_counts(catalog: DataFrame) -> DataFrame:
    """Movies and mean rating per release year and genre."""
    return by_genre(catalog).groupBy("release_year", "genre").agg(
        F.count(F.lit(1)).alias("movies"), _mean("score").alias("avg_score")
    )


def top_movies_per_genre(catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-rated movies per genre, ties by title id."""
    rated = by_genre(catalog).where(F.col("score").isNotNull())
    w = Window.partitionBy("genre").orderBy(F.col("score").desc(), F.col("movie_id"))
    return rated.select("genre", "movie_id", "name", "score", F.row_number().over(w).alias("rank")).where(
        F.col("rank") <= k
    ).select("genre", "rank", "movie_id", "name", "score")


def gross_amount(gross) -> F.Column:
    """'$' and digits with optional comma groups as a number, else NULL."""
    g = F.col(gross)
    return F.when(g.rlike(GROSS_AMOUNT), F.regexp_replace(g, "[$,]", "").try_cast("bigint"))


def top_grossing_movies(catalog: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-grossing movies per release year, ties by title id."""
    with_amount = catalog.select("release_year", "movie_id", "name", gross_amount("gross").alias("amount")).where(
        F.col("amount").isNotNull()
    )
    w = Window.partitionBy("release_year").orderBy(F.col("amount").desc(), F.col("movie_id"))
    return with_amount.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k).select(
        "release_year", "rank", "movie_id", "name", "amount"
    )


def top_people(scores: DataFrame, profiles: DataFrame, k: int = 20, min_titles: int = 3) -> DataFrame:
    """The ``k`` best-scored people per role with at least ``min_titles`` rated titles."""
    eligible = scores.where(F.col("movie_num") >= min_titles)
    w = Window.partitionBy("role").orderBy(F.col("avg_score").desc(), F.col("person_id"))
    ranked = eligible.select("*", F.row_number().over(w).alias("rank")).where(F.col("rank") <= k)
    return ranked.join(profiles, "person_id", "left").select(
        "role", "rank", "person_id", "name", "movie_num", "avg_score"
    )


def most_fetched_pages(pages: DataFrame, site: Site = DEFAULT_SITE, k: int = 20) -> DataFrame:
    """The ``k`` page keys fetched most often (allowed hosts, any status), with their share of all rows.

    The global top-k keeps ``k`` rows per task before its single final sort, and
    the row total is a scalar subquery, so nothing but ``k`` rows meets in one place.
    """
    total_rows = pages.select(F.count(F.lit(1))).scalar()
    counts = (
        with_page_class(pages.select("page_id", "url"), site).where(F.col("allowed"))
        .groupBy("page_key").agg(F.first("kind").alias("kind"), F.count(F.lit(1)).alias("fetches"))
    )
    top = counts.orderBy(F.col("fetches").desc(), F.col("page_key")).limit(k)
    w = Window.orderBy(F.col("fetches").desc(), F.col("page_key"))
    return top.select(
        F.row_number().over(w).alias("rank"), "page_key", "kind", "fetches",
        (F.col("fetches") / total_rows).cast("double").alias("share"),
    )


def crawl_daily_volume(pages: DataFrame) -> DataFrame:
    """Per UTC day and kind: fetches, successes, failures and body characters."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    return pages.select(
        utc_day("fetched_at").alias("day"), page_kind("url").alias("kind"), ok.alias("ok"),
        F.length("html").alias("chars"),
    ).groupBy("day", "kind").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("ok")).alias("ok"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("bytes"),
    )


def body_digest(html: str = "html") -> F.Column:
    """SHA-256 of the body, computed before any shuffle so bodies never move."""
    return F.sha2(F.col(html), 256)


def refetch_stats(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per allowed page: fetches, successful fetches, distinct bodies, first and last fetch time."""
    rows = with_page_class(pages, site).where(F.col("allowed")).select(
        "page_key", "kind", "fetched_at",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
        body_digest().alias("digest"),
    )
    return rows.groupBy("page_key").agg(
        F.first("kind").alias("kind"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("ok")).alias("ok_fetches"),
        F.countDistinct("digest").alias("distinct_bodies"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def duplicate_bodies(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Usable fetches whose body repeats an earlier fetch of the same page exactly."""
    usable = with_page_class(pages, site).where(is_usable()).select(
        "page_id", "page_key", "fetched_at", body_digest().alias("digest"), F.length("html").alias("chars")
    )
    firsts = usable.groupBy("page_key", "digest", "chars").agg(
        F.min_by("page_id", F.struct("fetched_at", "page_id")).alias("original_id")
    )
    return usable.join(firsts, ["page_key", "digest", "chars"]).where(
        F.col("page_id") != F.col("original_id")
    ).select("page_id", "page_key", "original_id")


def url_variants(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Titles and people fetched under two or more distinct URLs, with the sorted URLs."""
    rows = with_page_class(pages.select("page_id", "url"), site).where(
        F.col("allowed") & F.col("kind").isin("title", "person")
    )
    return rows.groupBy("page_key").agg(
        F.first("kind").alias("kind"),
        F.countDistinct("url").alias("variants"),
        F.sort_array(F.collect_set("url")).alias("urls"),
    ).where(F.col("variants") >= 2)


def rating_drift(fetch_ratings: DataFrame) -> DataFrame:
    """Titles with at least two distinct ratings over their rated usable fetches.

    ``fetch_ratings``: ``(movie_id, page_id, fetched_at, score)`` per usable title fetch.
    """
    rated = fetch_ratings.where(F.col("score").isNotNull())
    order = F.struct("fetched_at", "page_id")
    return rated.groupBy("movie_id").agg(
        F.min_by("score", order).alias("first_score"),
        F.max_by("score", order).alias("last_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.countDistinct("score").alias("distinct_scores"),
        F.count(F.lit(1)).alias("fetches"),
    ).where(F.col("distinct_scores") >= 2)


def latest_ratings(fetch_ratings: DataFrame) -> DataFrame:
    """Each title's rating at its latest rated usable fetch (ties: larger page_id)."""
    rated = fetch_ratings.where(F.col("score").isNotNull())
    latest = rated.groupBy("movie_id").agg(
        F.max_by(F.struct("score", "fetched_at"), F.struct("fetched_at", "page_id")).alias("l")
    )
    return latest.select("movie_id", "l.score", F.col("l.fetched_at").alias("seen_at"))


def stale_stored_ratings(stored_movies: DataFrame, fetch_ratings: DataFrame) -> DataFrame:
    """Stored movies whose stored rating differs from the latest rated fetch (NULL differs from any value)."""
    latest = latest_ratings(fetch_ratings)
    stored = stored_movies.select(
        F.col("id").alias("movie_id"),
        F.when(F.col("score") != -1, F.col("score").cast("decimal(3,1)")).alias("stored_score"),
    )
    return stored.join(latest, "movie_id").where(~F.col("stored_score").eqNullSafe(F.col("score"))).select(
        "movie_id", "stored_score", F.col("score").alias("page_score"), "seen_at"
    )


def person_name_changes(people: DataFrame, profiles: DataFrame) -> DataFrame:
    """Named stored people whose page name differs once both are trimmed of spaces."""
    named = people.where(F.col("actor_name").isNotNull() & (F.col("actor_name") != "")).select(
        "role", F.col("id").alias("person_id"), F.col("actor_name").alias("stored_name")
    )
    return named.join(profiles.withColumnRenamed("name", "page_name"), "person_id").where(
        F.trim("stored_name") != F.trim("page_name")
    ).select("role", "person_id", "stored_name", "page_name")


def listing_coverage(links: DataFrame, titles: DataFrame, first: int = 2000, last: int = 2019) -> DataFrame:
    """Per genre: listing pages, links, distinct titles, fetched titles, fetched titles in the year range."""
    fetched = titles.select(
        "movie_id", F.lit(True).alias("has_page"), F.col("release_year").between(first, last).alias("in_range")
    )
    per_title = links.groupBy("genre", "movie_id").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_title.join(fetched, "movie_id", "left")
    per_genre = flagged.groupBy("genre").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count("has_page").alias("fetched"),
        F.count_if(F.coalesce("in_range", F.lit(False))).alias("in_years"),
    )
    pages = links.groupBy("genre").agg(
        F.countDistinct("listing_page_id").alias("listing_pages"), F.count(F.lit(1)).alias("links")
    )
    return pages.join(per_genre, "genre").select("genre", "listing_pages", "links", "titles", "fetched", "in_years")


def filmography_coverage(resolved: DataFrame) -> DataFrame:
    """Per person and role: distinct titles, rated from store or page, unrated, and the rated share."""
    titles = resolved.groupBy("role", "person_id", "movie_id").agg(F.first("source", ignorenulls=True).alias("source"))
    agg = titles.groupBy("role", "person_id").agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(F.col("source") == "store").alias("from_store"),
        F.count_if(F.col("source") == "page").alias("from_page"),
        F.count_if(F.col("source").isNull()).alias("unrated"),
    )
    return agg.withColumn("coverage", ((F.col("from_store") + F.col("from_page")) / F.col("titles")).cast("double"))


def person_credit_counts(catalog: DataFrame, films: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per role and person: catalog movies billing them, filmography length, and billed titles missing from it."""
    billed = movie_credits(catalog).select("role", "person_id", "movie_id").distinct()
    listed = films.select("role", "person_id", "movie_id").distinct()
    has_page = profiles.select("person_id", F.lit(True).alias("has_page"))
    billed_flags = billed.join(listed.withColumn("on_page", F.lit(True)), ["role", "person_id", "movie_id"], "left").join(
        has_page, "person_id", "left"
    )
    billed_counts = billed_flags.groupBy("role", "person_id").agg(
        F.count(F.lit(1)).alias("billed"),
        F.count_if(F.col("on_page").isNull() & F.coalesce("has_page", F.lit(False))).alias("billed_not_listed"),
    )
    listed_counts = listed.groupBy("role", "person_id").agg(F.count(F.lit(1)).alias("listed"))
    return billed_counts.join(listed_counts, ["role", "person_id"], "full_outer").select(
        "role", "person_id",
        F.coalesce("billed", F.lit(0)).alias("billed"),
        F.coalesce("listed", F.lit(0)).alias("listed"),
        F.coalesce("billed_not_listed", F.lit(0)).alias("billed_not_listed"),
    )


TITLE_REPORT_FIELDS = (
    "name", "score", "release_year", "gross", "runtime", "aspect_ratio",
    "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
)


def is_missing(c: F.Column) -> F.Column:
    """Whether an extracted value is of no use: NULL or empty."""
    return c.isNull() | (c.cast("string") == "")


def extraction_report(titles: DataFrame, profiles: DataFrame, films: DataFrame,
                      links: DataFrame, listings: DataFrame) -> DataFrame:
    """Per kind and field: chosen pages of that kind and how many lack a usable value."""
    title_flags = titles.select(
        F.lit("title").alias("kind"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("field"), is_missing(F.col(f)).alias("missing")) for f in TITLE_REPORT_FIELDS
        ])).alias("f"),
    )
    with_titles = films.select("person_id").distinct().withColumn("has_titles", F.lit(True))
    person_rows = profiles.join(with_titles, "person_id", "left")
    person_flags = person_rows.select(
        F.lit("person").alias("kind"),
        F.explode(F.array(
            F.struct(F.lit("name").alias("field"), is_missing(F.col("name")).alias("missing")),
            F.struct(F.lit("titles").alias("field"), F.col("has_titles").isNull().alias("missing")),
        )).alias("f"),
    )
    linked = links.select("listing_page_id").distinct().withColumn("has_links", F.lit(True))
    listing_flags = listings.join(linked, "listing_page_id", "left").select(
        F.lit("listing").alias("kind"),
        F.struct(F.lit("links").alias("field"), F.col("has_links").isNull().alias("missing")).alias("f"),
    )
    flags = title_flags.unionByName(person_flags).unionByName(listing_flags)
    return flags.groupBy("kind", F.col("f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(F.col("f.missing")).alias("missing")
    )


def approx_daily_distinct_pages(pages: DataFrame, site: Site = DEFAULT_SITE, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct page keys per UTC day and kind."""
    rows = with_page_class(pages.select("page_id", "url", "fetched_at"), site).where(F.col("allowed"))
    return rows.groupBy(utc_day("fetched_at").alias("day"), "kind").agg(
        F.approx_count_distinct("page_key", rsd).alias("pages")
    )


def approx_score_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of catalog ratings per genre."""
    rated = by_genre(catalog).where(F.col("score").isNotNull())
    q = F.percentile_approx(F.col("score").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("genre").agg(F.count(F.lit(1)).alias("rated"), q.alias("q")).select(
        "genre", "rated", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )


def approx_people_per_genre(catalog: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct credited people per genre and role."""
    credits = movie_credits(catalog, carry=("genres",))
    return credits.select("role", "person_id", F.explode("genres").alias("genre")).groupBy("genre", "role").agg(
        F.approx_count_distinct("person_id", rsd).alias("people")
    )


def late_arrivals(pages: DataFrame, allowance_seconds: int = 3600, block_rows: int = 1_000_000) -> DataFrame:
    """Rows whose fetch time lies more than the allowance before the latest time seen earlier in arrival order.

    ``pages`` must carry ``arrival_file`` and ``arrival_row`` (file name and row
    index within it); files arrive in name order. The running maximum is a
    two-level scan: per block of ``block_rows`` rows, a prefix over the
    (few) block maxima, and a bounded window inside each block.
    """
    rows = pages.select(
        "page_id", "url", "fetched_at", "arrival_file", "arrival_row",
        F.floor(F.col("arrival_row") / block_rows).alias("block"),
    )
    blocks = rows.groupBy("arrival_file", "block").agg(F.max("fetched_at").alias("block_max"))
    prefix_w = Window.orderBy("arrival_file", "block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("arrival_file", "block", F.max("block_max").over(prefix_w).alias("before_block"))
    in_block_w = Window.partitionBy("arrival_file", "block").orderBy("arrival_row").rowsBetween(
        Window.unboundedPreceding, -1
    )
    scanned = rows.withColumn("in_block", F.max("fetched_at").over(in_block_w)).join(
        prefix, ["arrival_file", "block"]
    )
    seen = F.greatest("in_block", "before_block")
    lateness = F.unix_micros(seen) - F.unix_micros(F.col("fetched_at"))
    return scanned.select(
        "page_id", "url", "fetched_at", seen.alias("watermark"),
        (lateness / 1_000_000).alias("lateness_seconds"),
        "arrival_file", "arrival_row",
    ).where(F.col("lateness_seconds") > allowance_seconds)


def stored_score_drift(people: DataFrame, recomputed: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Scored stored people whose stored count or mean disagrees with a recompute from the crawl.

    ``people``: stored rows with ``role``; ``recomputed``: ``person_scores`` output.
    A stored row counted from repeated records, or from titles whose rating has
    since moved, shows up here. People the crawl cannot rate (no page, or no
    rated title on it) are left out: there is nothing to compare with.
    """
    stored = people.where(F.coalesce(F.col("movie_num"), F.lit(0)) > 0).select(
        "role", F.col("id").alias("person_id"),
        F.col("movie_num").cast("bigint").alias("stored_num"), F.col("actor_score").alias("stored_avg"),
    )
    crawl = recomputed.where(F.col("movie_num") > 0).select(
        "role", "person_id", F.col("movie_num").alias("crawl_num"), F.col("avg_score").alias("crawl_avg")
    )
    joined = stored.join(crawl, ["role", "person_id"], "inner")
    delta = F.col("stored_avg") - F.col("crawl_avg")
    off = (F.col("stored_num") != F.col("crawl_num")) | F.coalesce(F.abs(delta) > tolerance, F.lit(True))
    return joined.where(off).select(
        "role", "person_id", "stored_num", "crawl_num", "stored_avg", "crawl_avg", delta.alias("delta")
    )


def genre_person_scores(catalog: DataFrame, min_movies: int = 2) -> DataFrame:
    """Per genre, role and person: rated catalog movies billing them in that genre and their mean.

    A movie counts in each of its genres and once per person and role, whatever
    the slot. Only people with at least ``min_movies`` rated movies in the genre are kept.
    """
    credits = movie_credits(catalog.where(F.col("score").isNotNull()), carry=("score", "genres")).select(
        "movie_id", "role", "person_id", "score", F.explode("genres").alias("genre")
    ).dropDuplicates(["genre", "role", "person_id", "movie_id"])
    per_genre = credits.groupBy("genre", "role", "person_id").agg(
        F.count(F.lit(1)).alias("movies"), _mean("score").alias("avg_score")
    )
    return per_genre.where(F.col("movies") >= min_movies)


def crawl_health_daily(pages: DataFrame, late_rows: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Per UTC day: fetches, and the shares of usable fetches, repeated bodies and late rows.

    ``repeated_share`` is the share of the day's usable fetches whose body repeats
    an earlier usable fetch of the same page; it counts the originals per
    (page, body) group instead of joining fetches back, so no per-row join runs.
    ``late_rows``: output of :func:`late_arrivals`.
    """
    rows = with_page_class(pages, site).select(
        utc_day("fetched_at").alias("day"), is_usable().alias("usable"), "page_key", "fetched_at", "page_id",
        F.when(is_usable(), body_digest()).alias("digest"), F.when(is_usable(), F.length("html")).alias("chars"),
    )
    per_day = rows.groupBy("day").agg(F.count(F.lit(1)).alias("fetches"), F.count_if("usable").alias("usable"))
    originals = (
        rows.where("usable").groupBy("page_key", "digest", "chars")
        .agg(F.min_by("day", F.struct("fetched_at", "page_id")).alias("day"))
        .groupBy("day").agg(F.count(F.lit(1)).alias("originals"))
    )
    late = late_rows.groupBy(utc_day("fetched_at").alias("day")).agg(F.count(F.lit(1)).alias("late"))
    joined = per_day.join(originals, "day", "left").join(late, "day", "left")
    originals_n = F.coalesce("originals", F.lit(0))
    return joined.select(
        "day", "fetches",
        (F.col("usable") / F.col("fetches")).cast("double").alias("usable_share"),
        F.when(F.col("usable") > 0, (F.col("usable") - originals_n) / F.col("usable")).cast("double").alias("repeated_share"),
        (F.coalesce("late", F.lit(0)) / F.col("fetches")).cast("double").alias("late_share"),
    )


def title_rating_sources(catalog: DataFrame, stored_movies: DataFrame, fetch_ratings: DataFrame) -> DataFrame:
    """Per catalog title: its stored rating, its chosen page's rating and its latest page rating.

    ``used`` names the source the score jobs take ('store' when a stored rating
    exists, else 'page', NULL when neither); ``agree`` is true when every
    present rating is the same. Helps decide whether stored ratings need a refresh.
    """
    stored = stored_movies.select(
        F.col("id").alias("movie_id"),
        F.when(F.col("score") != -1, F.col("score").cast("decimal(3,1)")).alias("stored_score"),
    )
    latest = latest_ratings(fetch_ratings).select("movie_id", F.col("score").alias("latest_score"), "seen_at")
    joined = (
        catalog.select("movie_id", F.col("score").alias("chosen_score"))
        .join(stored, "movie_id", "left")
        .join(latest, "movie_id", "left")
    )
    present = F.filter(F.array("stored_score", "chosen_score", "latest_score"), lambda x: x.isNotNull())
    return joined.select(
        "movie_id", "stored_score", "chosen_score", "latest_score", "seen_at",
        F.when(F.col("stored_score").isNotNull(), F.lit("store"))
        .when(F.col("chosen_score").isNotNull(), F.lit("page")).alias("used"),
        (F.size(F.array_distinct(present)) <= 1).alias("agree"),
    )


def listing_page_drift(listing_fetches: DataFrame) -> DataFrame:
    """Listing pages whose set of linked titles differs between usable fetches.

    ``listing_fetches``: parsed fields of every usable listing fetch. Per page:
    fetches, how many distinct title sets were seen, and the titles added and
    removed between the earliest and the latest fetch. A page whose titles all
    moved by the same offset shows as equal adds and removes (a pagination
    shift); only adds means newly listed titles.
    """
    ids = F.array_sort(F.array_distinct(F.filter(
        F.transform("title_hrefs", lambda h: title_id_of_href(h)), lambda x: x.isNotNull()
    )))
    rows = listing_fetches.select("page_key", "page_id", "fetched_at", ids.alias("ids"))
    order = F.struct("fetched_at", "page_id")
    per_page = rows.groupBy("page_key").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.countDistinct(F.array_join("ids", ",")).alias("distinct_link_sets"),
        F.min_by("ids", order).alias("first_ids"),
        F.max_by("ids", order).alias("last_ids"),
    )
    return per_page.where(F.col("distinct_link_sets") >= 2).select(
        "page_key", "fetches", "distinct_link_sets",
        F.array_except("last_ids", "first_ids").alias("added"),
        F.array_except("first_ids", "last_ids").alias("removed"),
    )
