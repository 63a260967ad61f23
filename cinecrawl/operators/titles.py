"""Title-page jobs: one typed movie record per chosen title page, ratings, credits, year filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.fields import (
    aspect_ratio_value, clean_name, gross_value, runtime_minutes, score_value, year_value,
)
from cinecrawl.functions.urls import person_id_of_href
from cinecrawl.schemas import TITLE_COLUMNS


def title_record_columns() -> list[F.Column]:
    """URL and typed movie fields of a parsed title page."""
    return [
        F.col("url"),
        clean_name("title_name").alias("name"),
        score_value("rating_text").alias("score"),
        year_value("year_text").alias("release_year"),
        gross_value("gross_text").alias("gross"),
        runtime_minutes("time_texts").alias("runtime"),
        aspect_ratio_value("ratio_text").alias("aspect_ratio"),
        person_id_of_href(F.try_element_at("director_hrefs", F.lit(1))).alias("director_id"),
        *[
            person_id_of_href(F.try_element_at("cast_hrefs", F.lit(k))).alias(f"actor_{k}_id")
            for k in (1, 2, 3)
        ],
    ]


def title_records(fields: DataFrame) -> DataFrame:
    """Typed movie fields of each chosen title page, any year; keeps page_id, url, fetched_at."""
    return fields.where(F.col("kind") == "title").select(
        F.col("page_key").alias("movie_id"), "page_id", "fetched_at", *title_record_columns()
    )


def title_extract(fields: DataFrame) -> DataFrame:
    """Typed title records in the published column order."""
    return title_records(fields).select(*TITLE_COLUMNS)


def title_ratings(fields: DataFrame) -> DataFrame:
    """The rating of each chosen title page, NULL when absent or not a plain number."""
    return fields.where(F.col("kind") == "title").select(
        F.col("page_key").alias("movie_id"), score_value("rating_text").alias("score")
    )


def movies_in_years(titles: DataFrame, first: int = 2000, last: int = 2019) -> DataFrame:
    """Movies released between ``first`` and ``last`` inclusive; a NULL year is dropped."""
    return titles.where(F.col("release_year").between(first, last))


def movie_credits(movies: DataFrame, carry=()) -> DataFrame:
    """One row per movie and billed person: the director (slot 1) and actors (slots 1-3).

    ``carry`` names other columns of the movie row to keep on each credit, so
    callers need not join the credits back to the movies.
    """
    slots = F.array(
        F.struct(F.lit("director").alias("role"), F.lit(1).alias("slot"), F.col("director_id").alias("person_id")),
        *[
            F.struct(F.lit("actor").alias("role"), F.lit(k).alias("slot"), F.col(f"actor_{k}_id").alias("person_id"))
            for k in (1, 2, 3)
        ],
    )
    return (
        movies.select("movie_id", *carry, F.explode(slots).alias("c"))
        .select("movie_id", "c.role", "c.slot", "c.person_id", *carry)
        .where(F.col("person_id").isNotNull())
    )


def co_director_titles(fields: DataFrame) -> DataFrame:
    """Titles whose director block links two or more distinct people, in page order."""
    ids = F.filter(F.transform("director_hrefs", lambda h: person_id_of_href(h)), lambda x: x.isNotNull())
    return (
        fields.where(F.col("kind") == "title")
        .select(F.col("page_key").alias("movie_id"), F.array_distinct(ids).alias("directors"))
        .where(F.size("directors") >= 2)
    )
