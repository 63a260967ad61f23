"""Expected ratings: what they may depend on, and how close they come."""

from __future__ import annotations

from statistics import mean, pvariance

import pytest
from pyspark.sql import functions as F

from cinecrawl.operators.expected import expected_ratings
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.session import materialize


@pytest.fixture(scope="module")
def catalog(spark, mid_dir):
    """The crawl's catalog ten times over, with years, people and scores that differ between the copies."""
    copies = CrawlInputs(spark, mid_dir).catalog.crossJoin(spark.range(10).withColumnRenamed("id", "copy"))
    moved = copies.select(
        F.concat("movie_id", "copy").alias("movie_id"), "genres", "gross", "runtime", "actor_1_id", "actor_2_id",
        F.concat("director_id", "copy").alias("director_id"), "actor_3_id",
        (2000 + (F.col("release_year") + F.col("copy")) % 20).alias("release_year"), "score",
    )
    return materialize(moved)


def _error(rows):
    rated = [(float(r["score"]), r["expected"]) for r in rows if r["score"] is not None]
    return mean((a - b) ** 2 for a, b in rated) / pvariance([a for a, _ in rated])


def test_no_estimate_depends_on_its_own_rating(catalog):
    before = {r["movie_id"]: r for r in expected_ratings(catalog).collect()}
    assert len(before) == catalog.count() and all(r["expected"] is not None for r in before.values())
    assert _error(before.values()) <= 1.1
    some = sorted(m for m, r in before.items() if r["score"] is not None)[::997]
    for movie, score in zip(some, ("1.0", None)):
        changed = F.when(F.col("movie_id") == movie, F.lit(score)).otherwise(F.col("score")).cast("decimal(3,1)")
        after = {r["movie_id"]: r for r in expected_ratings(catalog.withColumn("score", changed)).collect()}
        assert after[movie]["expected"] == before[movie]["expected"]


def test_learns_years_and_people(catalog):
    by_year = catalog.withColumn("score", ((F.col("release_year") - 1960) / 10).cast("decimal(3,1)"))
    assert _error(expected_ratings(by_year).collect()) < 0.05
    by_actor = catalog.withColumn("score", (F.crc32(F.col("actor_1_id").cast("binary")) % 9 + 1).cast("decimal(3,1)"))
    assert _error(expected_ratings(by_actor.where("actor_1_id IS NOT NULL")).collect()) < 0.7


def test_few_or_no_ratings(catalog):
    few = catalog.orderBy("movie_id").limit(30).withColumn("score", F.lit(None).cast("decimal(3,1)"))
    assert {r["expected"] for r in expected_ratings(few).collect()} == {None}
    assert expected_ratings(catalog.where("false")).collect() == []
    same = few.withColumn("score", F.lit("6.5").cast("decimal(3,1)"))
    assert {r["expected"] for r in expected_ratings(same).collect()} == {6.5}
