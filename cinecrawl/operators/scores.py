"""Person scores: resolve each filmography title's rating, aggregate, fold into stored state.

A title's rating comes from the stored catalog when it has one, else from the
title page. Each title counts once per person and role. Sums are exact
decimals; a mean is the sum cast to double divided by the count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.fields import score_text
from cinecrawl.schemas import SCORE, SCORE_SUM
from cinecrawl.site import DEFAULT_SITE, Site

# Separators of the stored rating-list text, per role.
HISTORY_SEPARATORS = {"actor": ", ", "director": ","}
# A token of the stored rating list that counts as a number.
DECIMAL_TOKEN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def resolve_scores(films: DataFrame, stored_movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each filmography entry with its rating and where it came from, the store winning; repeats kept.

    Both lookups hold a title once and are joined as they are: a side grouped by the
    join key would keep adaptive execution from splitting a title on very many filmographies.
    """
    store = stored_movies.where(F.col("score") != -1).select(
        F.col("id").alias("movie_id"), F.col("score").cast(SCORE).alias("store_score")
    )
    page = ratings.where(F.col("score").isNotNull()).select("movie_id", F.col("score").alias("page_score"))
    source = F.when(F.col("store_score").isNotNull(), F.lit("store")).when(F.col("page_score").isNotNull(), F.lit("page"))
    return films.join(store, "movie_id", "left").join(page, "movie_id", "left").select(
        "role", "person_id", "pos", "movie_id",
        F.coalesce("store_score", "page_score").alias("score"), source.alias("source"),
    )


def missing_titles(films: DataFrame, stored_movies: DataFrame, chosen: DataFrame,
                   site: Site = DEFAULT_SITE) -> DataFrame:
    """Titles on a filmography with no stored rating and no chosen title page."""
    rated_in_store = stored_movies.where(F.col("score") != -1).select(F.col("id").alias("movie_id"))
    fetched = chosen.where(F.col("kind") == "title").select(F.col("page_key").alias("movie_id"))
    return (
        films.join(rated_in_store, "movie_id", "left_anti")
        .join(fetched, "movie_id", "left_anti")
        .groupBy("movie_id")
        .agg(F.countDistinct("role", "person_id").alias("requested_by"))
        .select("movie_id", site.title_url(F.col("movie_id")).alias("url"), "requested_by")
    )


def distinct_titles(resolved: DataFrame) -> DataFrame:
    """Each (role, person, title) once, at its first position."""
    return resolved.groupBy("role", "person_id", "movie_id").agg(
        F.min("pos").alias("pos"), F.first("score", ignorenulls=True).alias("score")
    )


def aggregate_scores(titles: DataFrame) -> DataFrame:
    """Count, exact sum and mean of the rated titles per role and person."""
    agg = titles.groupBy("role", "person_id").agg(
        F.count("score").alias("movie_num"),
        F.coalesce(F.sum("score"), F.lit(0)).cast(SCORE_SUM).alias("score_sum"),
    )
    return agg.withColumn(
        "avg_score",
        F.when(F.col("movie_num") > 0, F.col("score_sum").cast("double") / F.col("movie_num")),
    )


def person_scores(resolved: DataFrame) -> DataFrame:
    """Mean rating per role and person over distinct rated titles."""
    return aggregate_scores(distinct_titles(resolved)).select(
        "role", "person_id", "movie_num", "score_sum", "avg_score"
    )


def _ordered_join(items: F.Column, role: F.Column) -> F.Column:
    """Join the ``v`` fields of ``items`` sorted by position, with the role's separator."""
    values = F.transform(F.array_sort(items), lambda x: x["v"])
    return F.when(role == "actor", F.array_join(values, HISTORY_SEPARATORS["actor"])).otherwise(
        F.array_join(values, HISTORY_SEPARATORS["director"])
    )


def history_text(titles: DataFrame, group=("role", "person_id")) -> DataFrame:
    """Rated titles' ratings with one decimal in page order, joined by the role's separator."""
    rated = titles.where(F.col("score").isNotNull())
    collected = rated.groupBy(*group).agg(
        F.collect_list(F.struct("pos", "movie_id", score_text("score").alias("v"))).alias("items")
    )
    return collected.select(*group, _ordered_join(F.col("items"), F.col("role")).alias("history"))


def score_history(resolved: DataFrame) -> DataFrame:
    """Each person's rated titles' ratings in page order as one text."""
    return history_text(distinct_titles(resolved))


def observations(resolved: DataFrame) -> DataFrame:
    """Rated (role, person, title) observations, each once."""
    return distinct_titles(resolved).where(F.col("score").isNotNull()).select(
        "role", "person_id", "movie_id", "pos", "score"
    )


def uncounted(people: DataFrame, seen: DataFrame | None, new_obs: DataFrame) -> DataFrame:
    """Observations of stored people that are not in the log of counted ones, each once.

    ``people``: ``(role, id, …)``; ``seen``: ``(role, person_id, movie_id)`` or None for an
    empty log; ``new_obs``: ``(role, person_id, movie_id, score)``.
    """
    stored_keys = people.select("role", F.col("id").alias("person_id"))
    fresh = new_obs.select("role", "person_id", "movie_id", "score")
    if seen is not None:
        keys = ["role", "person_id", "movie_id"]
        fresh = fresh.join(seen.select(*keys), keys, "left_anti")
    return fresh.join(stored_keys, ["role", "person_id"], "left_semi").dropDuplicates(
        ["role", "person_id", "movie_id"]
    )


def merge_scores(people: DataFrame, fresh: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fold rated observations that were never counted before into stored person state.

    ``people``: ``(role, id, actor_name, actor_score, movie_num, …)``; ``fresh``: see :func:`uncounted`.
    """
    new = fresh.groupBy("role", "person_id").agg(
        F.count("score").alias("new_num"), F.sum("score").cast("double").alias("new_sum")
    )
    base = people.select(
        "role", F.col("id").alias("person_id"), F.col("actor_name").alias("stored_name"),
        F.col("movie_num").cast("bigint").alias("stored_num"), F.col("actor_score").alias("stored_avg"),
    )
    joined = base.join(new, ["role", "person_id"], "left").join(
        profiles.select("person_id", F.col("name").alias("page_name")), "person_id", "left"
    )
    has_new = F.coalesce(F.col("new_num"), F.lit(0)) > 0
    restart = F.coalesce(F.col("stored_num"), F.lit(0)) == 0
    stored_sum = F.col("stored_avg") * F.col("stored_num")
    movie_num = (
        F.when(has_new & restart, F.col("new_num"))
        .when(has_new, F.col("stored_num") + F.col("new_num"))
        .otherwise(F.col("stored_num"))
    )
    score_sum = (
        F.when(has_new & restart, F.col("new_sum"))
        .when(has_new, stored_sum + F.col("new_sum"))
        .otherwise(stored_sum)
    )
    name = F.when(has_new & restart, F.coalesce("page_name", F.lit(""))).otherwise(F.col("stored_name"))
    avg_score = F.when(has_new, score_sum / movie_num).otherwise(F.col("stored_avg"))
    return joined.select(
        "role", "person_id", name.alias("name"), movie_num.alias("movie_num"),
        score_sum.alias("score_sum"), avg_score.alias("avg_score"),
    )


def history_totals(people: DataFrame) -> DataFrame:
    """Exact total, token count and zero-token count of each stored rating-list text."""
    text = F.col("actor_total_score")
    tokens = F.filter(F.transform(F.split(text, ","), lambda t: F.trim(t)), lambda t: t != "")
    parsed = F.transform(tokens, lambda t: F.when(t.rlike(DECIMAL_TOKEN), t.try_cast("decimal(30,6)")))
    bad = F.exists(parsed, lambda x: x.isNull())
    total = F.aggregate(parsed, F.lit(0).cast("decimal(30,6)"), lambda acc, x: (acc + x).cast("decimal(30,6)"))
    return people.select(
        "role",
        F.col("id").alias("person_id"),
        F.when(text.isNull() | bad, F.lit(None)).otherwise(total).cast(SCORE_SUM).alias("total"),
        F.coalesce(F.size(tokens), F.lit(0)).cast("int").alias("tokens"),
        F.coalesce(F.size(F.filter(parsed, lambda x: x == 0)), F.lit(0)).cast("int").alias("zero_tokens"),
    )


AUDIT_REASONS = ("name_missing", "list_missing", "count_mismatch", "mean_mismatch")


def stored_people_audit(people: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Stored scored rows whose name, list, count or mean is inconsistent; the first failed check."""
    text = F.col("actor_total_score")
    tokens = F.filter(F.transform(F.split(text, ","), lambda t: F.trim(t)), lambda t: t != "")
    parsed = F.transform(tokens, lambda t: F.when(t.rlike(DECIMAL_TOKEN), t.try_cast("decimal(30,6)")))
    nonzero = F.size(F.filter(tokens, lambda t: ~F.coalesce(t.rlike(DECIMAL_TOKEN) & (t.try_cast("decimal(30,6)") == 0), F.lit(False))))
    total = F.when(~F.exists(parsed, lambda x: x.isNull()),
                   F.aggregate(parsed, F.lit(0).cast("decimal(30,6)"), lambda acc, x: (acc + x).cast("decimal(30,6)")))
    scored = F.coalesce(F.col("movie_num"), F.lit(0)) > 0
    mean = total.cast("double") / F.col("movie_num")
    mean_off = F.coalesce(F.abs(F.col("actor_score") - mean) > tolerance, F.lit(True))
    reason = (
        F.when(F.col("actor_name").isNull() | (F.col("actor_name") == ""), F.lit("name_missing"))
        .when(text.isNull() | (text == ""), F.lit("list_missing"))
        .when(F.col("movie_num") != nonzero, F.lit("count_mismatch"))
        .when(mean_off, F.lit("mean_mismatch"))
    )
    return people.where(scored).select(
        "role", F.col("id").alias("person_id"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())
