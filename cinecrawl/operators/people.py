"""Person-page jobs: profiles, filmographies, pending people, stubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.urls import title_id_of_href
from cinecrawl.site import DEFAULT_SITE, Site

ROLES = ("actor", "director")


def person_profiles(fields: DataFrame) -> DataFrame:
    """Each chosen person page's id and displayed name ('' when the page shows none)."""
    return fields.where(F.col("kind") == "person").select(
        F.col("page_key").alias("person_id"), F.coalesce("person_name", F.lit("")).alias("name")
    )


def listed_titles(prefer: str = "links") -> dict[str, F.Column]:
    """Per role, the titles that a parsed person page lists, in page order, repeats kept."""
    if prefer not in ("links", "row_ids"):
        raise ValueError("prefer must be 'links' or 'row_ids'")
    links = F.filter(F.transform("directed_hrefs", lambda h: title_id_of_href(h)), lambda x: x.isNotNull())
    rows = F.col("director_row_ids")
    first, second = (links, rows) if prefer == "links" else (rows, links)
    return {"actor": F.col("actor_row_ids"), "director": F.when(F.size(first) > 0, first).otherwise(second)}


def _explode_titles(fields: DataFrame, titles: F.Column) -> DataFrame:
    return (
        fields.where(F.col("kind") == "person")
        .select(F.col("page_key").alias("person_id"), F.posexplode(titles).alias("pos0", "movie_id"))
        .select("person_id", (F.col("pos0") + 1).cast("int").alias("pos"), "movie_id")
    )


def actor_filmography(fields: DataFrame) -> DataFrame:
    """Titles of ``id="actor-tt…"`` rows in raw page order, repeats kept."""
    return _explode_titles(fields, listed_titles()["actor"])


def director_filmography(fields: DataFrame, prefer: str = "links") -> DataFrame:
    """Titles of the director section in page order, repeats kept.

    The structural list (links of the block just before the director header)
    is used unless it is empty, then the raw ``id="director-tt…"`` row ids;
    ``prefer='row_ids'`` swaps the two.
    """
    return _explode_titles(fields, listed_titles(prefer)["director"])


def filmography(fields: DataFrame, prefer: str = "links") -> DataFrame:
    """Both roles' filmographies: ``(role, person_id, pos, movie_id)``."""
    return actor_filmography(fields).select(F.lit("actor").alias("role"), "*").unionByName(
        director_filmography(fields, prefer).select(F.lit("director").alias("role"), "*")
    )


def people_with_filmography(profiles: DataFrame, films: DataFrame) -> DataFrame:
    """Person pages whose role filmography is not empty, with its distinct title count."""
    counts = films.groupBy("role", "person_id").agg(F.countDistinct("movie_id").alias("titles"))
    return counts.join(profiles, "person_id", "inner").select("role", "person_id", "name", "titles")


def stored_people(actors: DataFrame, directors: DataFrame) -> DataFrame:
    """Both stored person tables with their role."""
    return actors.select(F.lit("actor").alias("role"), "*").unionByName(
        directors.select(F.lit("director").alias("role"), "*")
    )


def lookup_people(keys: DataFrame, people: DataFrame) -> DataFrame:
    """Each ``(role, person_id)`` of ``keys`` with its stored row's fields (NULL when not stored).

    ``people``: stored rows with ``role`` (see :func:`stored_people`); ids are
    unique per role, so the left join never multiplies ``keys``.
    """
    stored = people.select(
        "role", F.col("id").alias("person_id"), F.col("actor_name").alias("stored_name"),
        F.col("actor_score").alias("stored_avg"), F.col("movie_num").cast("bigint").alias("stored_num"),
    )
    return keys.join(stored, ["role", "person_id"], "left")


def pending_filter(role_col="role") -> F.Column:
    """Actors are pending with movie_num 0 or NULL; directors with movie_num NULL only."""
    role = F.col(role_col) if isinstance(role_col, str) else role_col
    return F.when(role == "actor", F.coalesce(F.col("movie_num"), F.lit(0)) == 0).otherwise(
        F.col("movie_num").isNull()
    )


def pending_people(people: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Stored people not yet scored, with the URL of their page."""
    return people.where(pending_filter()).select(
        "role", F.col("id").alias("person_id"), site.person_url(F.col("id")).alias("url")
    )


def person_stubs(credits: DataFrame, people: DataFrame) -> DataFrame:
    """One unscored stub per credited (role, person) with no stored row yet."""
    stored = people.select("role", F.col("id").alias("person_id"))
    return (
        credits.select("role", "person_id").distinct()
        .join(stored, ["role", "person_id"], "left_anti")
        .select(
            "role", "person_id", F.lit("").alias("name"),
            F.lit(None).cast("bigint").alias("movie_num"), F.lit(None).cast("double").alias("avg_score"),
        )
    )


def stubs_to_store_layout(stubs: DataFrame) -> DataFrame:
    """Unscored stubs as rows of a stored person table."""
    return stubs.select(
        F.col("person_id").alias("id"), F.col("name").alias("actor_name"),
        F.lit(None).cast("double").alias("actor_score"), F.lit(None).cast("string").alias("actor_total_score"),
        F.lit(None).cast("int").alias("movie_num"),
    )
