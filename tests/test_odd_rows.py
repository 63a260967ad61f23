"""Every job runs over the small tables with nulls, repeated rows and repeated keys,
plans no cartesian product or nested-loop join, and keeps one row per key in its main outputs."""

from __future__ import annotations

import os

import pytest

from cinecrawl.plans import jobs, streams

ODD = "odd"

KEYS = {
    "dedupe_pages": ["page_key"],
    "title_extract": ["movie_id"],
    "title_ratings": ["movie_id"],
    "movie_catalog_build": ["movie_id"],
    "catalog_upsert": ["id"],
    "movie_features": ["movie_id"],
    "person_scores": ["role", "person_id"],
    "merge_scores": ["role", "person_id"],
    "score_history": ["role", "person_id"],
    "person_profiles": ["person_id"],
    "actor_filmography": ["person_id", "pos"],
    "director_filmography": ["person_id", "pos"],
    "listing_links": ["listing_page_id", "pos"],
    "resolve_scores": ["role", "person_id", "pos"],
    "missing_titles": ["movie_id"],
    "crawl_frontier": ["url"],
    "pagination_reach": ["seed_url", "url"],
    "co_star_components": ["actor_id"],
    "actor_score_refresh": ["id"],
    "director_score_refresh": ["id"],
    "catalog_stream_ingest": ["movie_id"],
    "score_stream_update": ["role", "person_id"],
    "stream_dedupe_pages": ["page_key"],
    "stored_score_drift": ["role", "person_id"],
    "genre_person_scores": ["genre", "role", "person_id"],
    "crawl_health_daily": ["day"],
    "title_rating_sources": ["movie_id"],
    "catalog_export_json": ["id"],
    "listing_page_drift": ["page_key"],
    "crawl_to_scores": ["role", "id"],
    "score_refresh_by_rows": ["role", "id"],
    "stored_movies_refresh": ["id"],
    "title_versions": ["movie_id", "version"],
    "expected_ratings": ["movie_id"],
    "recover_title_fields": ["movie_id"],
    "title_layouts": ["layout", "field", "place"],
}


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], ODD)
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


JOB_NAMES = sorted(jobs.__all__) + sorted(
    n for n in dir(streams) if n.startswith(("stream_", "catalog_stream", "score_stream"))
)


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", [n for n in JOB_NAMES if callable(_job(n))])
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = _job(name)(spark, odd_dir)
    total = df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
    key = KEYS.get(name)
    if key:
        assert df.select(*key).distinct().count() == total, name
