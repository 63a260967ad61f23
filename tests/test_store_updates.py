"""Jobs that carry a crawl into the store, and title history, against plain Python."""

from __future__ import annotations

import os
from itertools import groupby

import pytest

from cinecrawl.operators import titles
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs


@pytest.fixture(scope="module")
def crawl(spark, mid_dir):
    return CrawlInputs(spark, mid_dir)


@pytest.fixture(scope="module")
def fetches(crawl):
    return sorted(titles.title_records(crawl.title_fetches).collect(), key=lambda r: (r.movie_id, r.fetched_at, r.page_id))


def _people(df):
    return {(r.role, r.id): (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num) for r in df.collect()}


def _folder(df):
    return os.path.dirname(os.path.dirname(df.inputFiles()[0]))


def test_newly_credited_people_are_scored(spark, mid_dir, crawl):
    first = jobs.crawl_to_scores(spark, mid_dir)
    got = _people(first)
    stored = {(r.role, r.id) for r in crawl.stored_people.collect()}
    for role, job in (("actor", jobs.actor_score_refresh), ("director", jobs.director_score_refresh)):
        want = {(role, r.id): (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num)
                for r in job(spark, mid_dir).collect()}
        assert {k: v for k, v in got.items() if k in stored and k[0] == role} == want
    new = {(r.role, r.person_id) for r in jobs.person_stubs(spark, mid_dir).collect()}
    assert set(got) == stored | new
    means = {(r.role, r.person_id): (r.movie_num, r.avg_score) for r in jobs.person_scores(spark, mid_dir).collect()}
    scored = {k for k in new if got[k][3]}
    assert scored == {k for k in new if means.get(k, (0,))[0] > 0} and scored
    for k in scored:
        assert (got[k][3], got[k][1]) == (means[k][0], pytest.approx(means[k][1]))
    assert _people(jobs.crawl_to_scores(spark, mid_dir, previous=_folder(first))) == got


def test_refresh_by_rows(spark, mid_dir):
    plain = _people(jobs.score_refresh_by_rows(spark, mid_dir, actor_prefixes=("actor",), prefer="links"))
    for role, job in (("actor", jobs.actor_score_refresh), ("director", jobs.director_score_refresh)):
        for r in job(spark, mid_dir).collect():
            assert plain[role, r.id] == (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num)
    by_rows = _people(jobs.score_refresh_by_rows(spark, mid_dir))
    assert set(by_rows) == set(plain)
    counted = [sum(v[3] or 0 for k, v in t.items() if k[0] == "actor") for t in (plain, by_rows)]
    assert counted[1] > counted[0]


def test_movies_in_years_keeps_both_ends(spark, mid_dir, crawl):
    years = {r.movie_id: r.release_year for r in crawl.titles.collect()}
    got = {r.movie_id for r in jobs.movies_in_years(spark, mid_dir).collect()}
    assert got == {m for m, y in years.items() if y is not None and 2000 <= y <= 2019}
    made = spark.createDataFrame([(str(y), y) for y in (1999, 2000, 2019, 2020)] + [("none", None)], "movie_id string, release_year int")
    assert {r.release_year for r in titles.movies_in_years(made).collect()} == {2000, 2019}


def test_catalog_in_the_store_layout(spark, mid_dir, crawl):
    def or_else(value, missing):
        return missing if value is None else value

    want = {
        r.movie_id: (r.url, or_else(r.name, "Error"), float(or_else(r.score, -1)), or_else(r.aspect_ratio, "-1"),
                     str(r.release_year), or_else(r.runtime, -1), r.director_id, r.actor_1_id, r.actor_2_id, r.actor_3_id,
                     or_else(r.gross, "-1"))
        for r in crawl.catalog.collect()
    }
    assert {r.id: tuple(r)[1:] for r in jobs.catalog_to_store_layout(spark, mid_dir).collect()} == want


def test_quarantine_writes_the_other_fetches_unchanged(spark, mid_dir, crawl):
    quarantined = jobs.page_quarantine(spark, mid_dir)
    bad = {r.page_id for r in quarantined.collect()}
    clean = spark.read.parquet(f"{_folder(quarantined)}/clean")
    want = {r.page_id: r.asDict() for r in crawl.pages.collect() if r.page_id not in bad}
    assert {r.page_id: {c: r[c] for c in crawl.pages.columns} for r in clean.collect()} == want
