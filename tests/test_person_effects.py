"""Effects of people on ratings, against the same system of equations solved at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecrawl.operators import effects
from cinecrawl.operators.effects import person_effects
from cinecrawl.plans.inputs import CrawlInputs

PEOPLE = ("director_id", "actor_1_id", "actor_2_id", "actor_3_id")
SCHEMA = "movie_id string, score decimal(3,1), " + ", ".join(f"{c} string" for c in PEOPLE)


def _solved(rows):
    """Base and effects of the penalised least-squares problem, as one dense system."""
    credited = [{("director" if c == "director_id" else "actor", r[c]) for c in PEOPLE if r[c] is not None} for r in rows]
    people = sorted(set().union(*credited))
    shown = np.array([[1.0] + [float(p in own) for p in people] for own in credited])
    scores = np.array([float(r["score"]) for r in rows])
    penalty = np.diag([0.0] + [3.0] * len(people))
    found = np.linalg.solve(shown.T @ shown + penalty, shown.T @ scores)
    return {
        p: (int(shown[:, k].sum()), float(scores[shown[:, k] > 0].mean()), found[0] + found[k])
        for k, p in enumerate(people, 1)
    }


def _check(titles):
    rows = [r for r in titles.collect() if r["score"] is not None]
    wanted = _solved(rows)
    got = {(r["role"], r["person_id"]): r for r in person_effects(titles).collect()}
    assert got.keys() == wanted.keys()
    for person, (number, average, adjusted) in wanted.items():
        assert got[person]["titles"] == number
        assert got[person]["avg_score"] == pytest.approx(average)
        assert got[person]["adjusted_score"] == pytest.approx(adjusted, rel=5e-5)
    return got


def test_equals_the_solved_system_on_the_crawl(spark, small_dir):
    _check(CrawlInputs(spark, small_dir).titles.select("movie_id", "score", *PEOPLE))


def test_one_person_in_a_third_of_all_titles(spark):
    busy = spark.range(600).select(
        F.concat(F.lit("t"), "id").alias("movie_id"), (F.crc32(F.col("id").cast("string").cast("binary")) % 90 / 10 + 1)
        .cast("decimal(3,1)").alias("score"),
        F.when(F.col("id") % 3 == 0, "busy").otherwise(F.concat(F.lit("d"), F.col("id") % 40)).alias("director_id"),
        F.concat(F.lit("a"), F.col("id") % 70).alias("actor_1_id"), F.concat(F.lit("a"), F.col("id") % 11).alias("actor_2_id"),
        F.lit(None).cast("string").alias("actor_3_id"),
    )
    _check(busy)


def test_shares_success_and_doubts_single_titles(spark):
    titles = spark.createDataFrame([
        ("t1", 10.0, "new", None, None, None), *[(f"s{k}", 9.0, "star", "partner", None, None) for k in range(20)],
        *[(f"p{k}", 5.0, "other", "partner", None, None) for k in range(20)], ("u", None, "unrated", None, None, None),
        ("twice", 6.0, "both", "both", "both", None), ("alone", 6.0, None, None, None, None),
    ], SCHEMA.replace("decimal(3,1)", "double")).withColumn("score", F.col("score").cast("decimal(3,1)"))
    got = _check(titles)
    assert got["director", "star"]["adjusted_score"] > got["director", "new"]["adjusted_score"]
    assert got["director", "star"]["adjusted_score"] > got["actor", "partner"]["adjusted_score"]
    assert ("director", "unrated") not in got and got["actor", "both"]["titles"] == 1


def test_without_titles_or_credits(spark):
    assert person_effects(spark.createDataFrame([], SCHEMA)).collect() == []
    alone = spark.sql("SELECT 't' movie_id, CAST(6 AS decimal(3,1)) score").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in PEOPLE]
    )
    assert person_effects(alone).collect() == []


def test_rounds_send_no_table_through_the_driver(spark, monkeypatch, request):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    plans, write = [], effects.write_and_read

    def noted(frame, label):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return write(frame, label)

    monkeypatch.setattr(effects, "write_and_read", noted)
    titles = spark.createDataFrame([("a", 8.0, "x", "y", None, None), ("b", 5.0, "x", "z", None, None)], SCHEMA.replace("decimal(3,1)", "double"))
    assert person_effects(titles).count() == 3
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)
