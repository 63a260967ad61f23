"""Score reports against plain-Python versions over the mid-size tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cinecrawl.operators import scores
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs


def test_genre_person_scores_equal_brute_force(spark, mid_dir):
    catalog = CrawlInputs(spark, mid_dir, kinds=("title", "listing")).catalog
    rows = catalog.collect()
    movies = defaultdict(set)
    score_of = {}
    for r in rows:
        if r.score is None:
            continue
        score_of[r.movie_id] = r.score
        people = {("director", r.director_id)} | {("actor", a) for a in (r.actor_1_id, r.actor_2_id, r.actor_3_id)}
        for role, person in people:
            if person is None:
                continue
            for genre in r.genres:
                movies[(genre, role, person)].add(r.movie_id)
    want = {
        k: (len(v), float(sum(score_of[m] for m in v)) / len(v)) for k, v in movies.items() if len(v) >= 2
    }
    got = {(r.genre, r.role, r.person_id): (r.movies, r.avg_score) for r in jobs.genre_person_scores(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for k, (n, mean) in want.items():
        assert got[k][0] == n and got[k][1] == pytest.approx(mean, rel=1e-12)


def test_stored_score_drift_equals_brute_force(spark, mid_dir):
    crawl = CrawlInputs(spark, mid_dir, kinds=("title", "person"))
    recomputed = {(r.role, r.person_id): (r.movie_num, r.avg_score)
                  for r in scores.person_scores(crawl.resolved).collect() if r.movie_num > 0}
    want = {}
    for r in crawl.stored_people.collect():
        if not r.movie_num or (r.role, r.id) not in recomputed:
            continue
        n, mean = recomputed[(r.role, r.id)]
        if n != r.movie_num or r.actor_score is None or abs(r.actor_score - mean) > 1e-6:
            want[(r.role, r.id)] = (r.movie_num, n)
    got = {(r.role, r.person_id): (r.stored_num, r.crawl_num) for r in jobs.stored_score_drift(spark, mid_dir).collect()}
    assert got == want
