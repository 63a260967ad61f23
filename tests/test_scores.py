"""Person scores checked against plain-Python versions, and the merge's replay and batch rules."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinecrawl.operators import scores
from cinecrawl.plans import jobs
from cinecrawl.schemas import SCORE

FILM_SCHEMA = "role string, person_id string, pos int, movie_id string"
STORED_SCHEMA = "id string, url string, name string, score double, aspect_ratio string, release_date string, " \
    "runtime int, director_id string, actor_1_id string, actor_2_id string, actor_3_id string, gross string"
PEOPLE_SCHEMA = "role string, id string, actor_name string, actor_score double, actor_total_score string, movie_num int"


def brute_force_scores(resolved_rows):
    first = {}
    for r in resolved_rows:
        key = (r["role"], r["person_id"], r["movie_id"])
        if key not in first or r["pos"] < first[key]["pos"]:
            first[key] = r
    out = defaultdict(lambda: [0, Decimal(0)])
    for (role, person, _), r in first.items():
        acc = out[(role, person)]
        if r["score"] is not None:
            acc[0] += 1
            acc[1] += r["score"]
    return {k: (n, s, (float(s) / n if n else None)) for k, (n, s) in out.items()}


@pytest.fixture(scope="module")
def small_case(spark):
    # Made-up filmographies: a repeated title, an unrated title, a store rating that beats the page.
    films = spark.createDataFrame([
        ("actor", "nm0000001", 1, "tt01"), ("actor", "nm0000001", 2, "tt02"),
        ("actor", "nm0000001", 3, "tt01"), ("actor", "nm0000001", 4, "tt03"),
        ("director", "nm0000001", 1, "tt02"),
        ("actor", "nm0000002", 1, "tt03"), ("actor", "nm0000002", 2, "tt04"),
        ("director", "nm0000003", 1, "tt04"),
    ], FILM_SCHEMA)
    stored = spark.createDataFrame([
        ("tt01", "u", "n", 6.5, "-1", "2001", -1, None, None, None, None, "-1"),
        ("tt04", "u", "n", -1.0, "-1", "2001", -1, None, None, None, None, "-1"),
    ], STORED_SCHEMA)
    ratings = spark.createDataFrame(
        [("tt01", Decimal("9.0")), ("tt02", Decimal("7.2")), ("tt03", None), ("tt04", None)],
        "movie_id string, score decimal(3,1)",
    )
    return scores.resolve_scores(films, stored, ratings)


def test_resolve_prefers_the_store(small_case):
    got = {(r.role, r.person_id, r.pos): (r.score, r.source) for r in small_case.collect()}
    assert got[("actor", "nm0000001", 1)] == (Decimal("6.5"), "store")
    assert got[("actor", "nm0000001", 2)] == (Decimal("7.2"), "page")
    assert got[("actor", "nm0000001", 4)] == (None, None)
    assert got[("director", "nm0000003", 1)] == (None, None)


def test_person_scores_small(small_case):
    got = {(r.role, r.person_id): (r.movie_num, r.score_sum, r.avg_score)
           for r in scores.person_scores(small_case).collect()}
    assert got[("actor", "nm0000001")] == (2, Decimal("13.7"), pytest.approx(6.85))
    assert got[("director", "nm0000001")] == (1, Decimal("7.2"), 7.2)
    assert got[("actor", "nm0000002")] == (0, Decimal("0.0"), None)
    assert got[("director", "nm0000003")] == (0, Decimal("0.0"), None)


def test_score_history_small(small_case):
    got = {(r.role, r.person_id): r.history for r in scores.score_history(small_case).collect()}
    assert got == {("actor", "nm0000001"): "6.5, 7.2", ("director", "nm0000001"): "7.2"}


def test_person_scores_equal_brute_force(spark, mid_dir):
    resolved = jobs.resolve_scores(spark, mid_dir)
    rows = [r.asDict() for r in resolved.collect()]
    want = brute_force_scores(rows)
    got = {(r.role, r.person_id): (r.movie_num, r.score_sum, r.avg_score)
           for r in scores.person_scores(resolved).collect()}
    assert set(got) == set(want)
    for key, (n, s, mean) in want.items():
        assert got[key][0] == n and got[key][1] == s, key
        assert (got[key][2] is None) == (mean is None)
        if mean is not None:
            assert got[key][2] == pytest.approx(mean, rel=1e-12)


def _people(spark):
    # Made-up stored state: a stub, a scored actor and a scored director.
    return spark.createDataFrame([
        ("actor", "nm0000001", "", None, None, None),
        ("actor", "nm0000002", "Old Name", 8.0, "8.0, 8.0", 2),
        ("director", "nm0000001", "Dir", 5.0, "5.0", 1),
    ], PEOPLE_SCHEMA)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "role string, person_id string, movie_id string, score decimal(3,1)")


OBS = [
    ("actor", "nm0000001", "tt01", Decimal("6.0")), ("actor", "nm0000001", "tt02", Decimal("7.0")),
    ("actor", "nm0000002", "tt03", Decimal("5.0")), ("director", "nm0000001", "tt04", Decimal("9.0")),
    ("actor", "nm0000009", "tt01", Decimal("6.0")),
]


def _as_map(df):
    return {(r.role, r.person_id): (r.name, r.movie_num, r.score_sum, r.avg_score) for r in df.collect()}


def _merge(people, seen, new_obs, profiles):
    fresh = scores.uncounted(people, seen, new_obs)
    return scores.merge_scores(people, fresh, profiles), fresh if seen is None else seen.unionByName(fresh)


def test_merge_rules(spark):
    profiles = spark.createDataFrame([("nm0000001", "New Name"), ("nm0000002", "Changed")], "person_id string, name string")
    got = _as_map(_merge(_people(spark), None, _obs(spark, OBS), profiles)[0])
    assert got[("actor", "nm0000001")] == ("New Name", 2, 13.0, 6.5)
    assert got[("actor", "nm0000002")] == ("Old Name", 3, 21.0, 7.0)
    assert got[("director", "nm0000001")] == ("Dir", 2, 14.0, 7.0)
    assert ("actor", "nm0000009") not in got


def test_merge_replay_and_batches(spark):
    profiles = spark.createDataFrame([], "person_id string, name string")
    people = _people(spark)
    once, seen_once = _merge(people, None, _obs(spark, OBS), profiles)
    once_rows = _as_map(once)

    # Replaying the same observations against the counted log changes nothing.
    replay_people = once.select("role", F.col("person_id").alias("id"), F.col("name").alias("actor_name"),
                                F.col("avg_score").alias("actor_score"), F.lit(None).cast("string").alias("actor_total_score"),
                                F.col("movie_num").cast("int"))
    again, _ = _merge(replay_people, seen_once, _obs(spark, OBS), profiles)
    assert _as_map(again) == once_rows

    # Two batches give the same counts and means as one.
    first, seen_first = _merge(people, None, _obs(spark, OBS[:2]), profiles)
    mid = first.select("role", F.col("person_id").alias("id"), F.col("name").alias("actor_name"),
                       F.col("avg_score").alias("actor_score"), F.lit(None).cast("string").alias("actor_total_score"),
                       F.col("movie_num").cast("int"))
    second, _ = _merge(mid, seen_first, _obs(spark, OBS[1:]), profiles)
    two = _as_map(second)
    assert set(two) == set(once_rows)
    for key, (name, n, s, mean) in once_rows.items():
        assert two[key][1] == n
        assert (two[key][3] is None and mean is None) or two[key][3] == pytest.approx(mean)


def test_history_totals_tokens(spark):
    people = spark.createDataFrame([
        ("actor", "nm0000001", "a", 7.0, "7.0, 0, 7.0", 2),
        ("director", "nm0000002", "b", 6.5, "6.0,7.0,", 2),
        ("actor", "nm0000003", "c", None, None, None),
        ("actor", "nm0000004", "d", None, "7.0, x", 1),
    ], PEOPLE_SCHEMA)
    got = {r.person_id: (r.total, r.tokens, r.zero_tokens) for r in scores.history_totals(people).collect()}
    assert got["nm0000001"] == (Decimal("14.0"), 3, 1)
    assert got["nm0000002"] == (Decimal("13.0"), 2, 0)
    assert got["nm0000003"] == (None, 0, 0)
    assert got["nm0000004"][0] is None


def test_score_column_type():
    assert SCORE.simpleString() == "decimal(3,1)"


def test_merge_job_continues_from_an_earlier_merge(spark, mid_dir):
    import os

    first = jobs.merge_scores(spark, mid_dir)
    folder = os.path.dirname(os.path.dirname(first.inputFiles()[0]))
    again = jobs.merge_scores(spark, mid_dir, previous=folder)

    def table(df):
        return {(r.role, r.person_id): (r.name, r.movie_num, r.avg_score) for r in df.collect()}

    once, twice = table(first), table(again)
    assert set(once) == set(twice)
    for key, (name, n, mean) in once.items():
        assert twice[key][:2] == (name, n), key
        assert (mean is None and twice[key][2] is None) or twice[key][2] == pytest.approx(mean), key
