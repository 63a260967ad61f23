"""Score refreshes, link resolution, missing titles, co-directors and late rows against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs


@pytest.fixture(scope="module")
def crawl(spark, mid_dir):
    return CrawlInputs(spark, mid_dir, kinds=("title", "person", "listing"))


def _title_score(stored, ratings):
    def score(movie_id):
        s = stored.get(movie_id)
        if s is not None and s != -1:
            return Decimal(str(s)).quantize(Decimal("0.1"))
        return ratings.get(movie_id)
    return score


@pytest.mark.parametrize("role,separator", [("actor", ", "), ("director", ",")])
def test_score_refresh(spark, mid_dir, crawl, role, separator):
    stored_rows = (crawl.stored_actors if role == "actor" else crawl.stored_directors).collect()
    score = _title_score({r.id: r.score for r in crawl.stored_movies.collect()},
                         {r.movie_id: r.score for r in crawl.ratings.collect()})
    names = {r.person_id: r.name for r in crawl.profiles.collect()}
    films = defaultdict(list)
    for r in sorted(crawl.films.where(f"role = '{role}'").collect(), key=lambda r: r.pos):
        if r.movie_id not in films[r.person_id]:
            films[r.person_id].append(r.movie_id)
    want = {}
    for r in stored_rows:
        pending = (r.movie_num in (0, None)) if role == "actor" else r.movie_num is None
        rated = [score(m) for m in films.get(r.id, []) if score(m) is not None]
        if pending and r.id in names and rated:
            want[r.id] = (names[r.id], float(sum(rated)) / len(rated),
                          separator.join(str(v) for v in rated), len(rated))
        else:
            want[r.id] = (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num)
    job = jobs.actor_score_refresh if role == "actor" else jobs.director_score_refresh
    got = {r.id: (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num) for r in job(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert (g[0], g[2], g[3]) == (w[0], w[2], w[3]), k
        assert (g[1] is None and w[1] is None) or g[1] == pytest.approx(w[1], rel=1e-12), k


def test_resolve_links_and_missing_titles(spark, mid_dir, crawl):
    pages = {r.page_key: r.page_id for r in crawl.chosen.where("kind = 'title'").collect()}
    want = {(r.listing_page_id, r.pos): (r.genre, r.movie_id, pages[r.movie_id])
            for r in crawl.links.collect() if r.movie_id in pages}
    got = {(r.listing_page_id, r.pos): (r.genre, r.movie_id, r.title_page_id) for r in jobs.resolve_links(spark, mid_dir).collect()}
    assert got == want

    rated_in_store = {r.id for r in crawl.stored_movies.collect() if r.score != -1}
    askers = defaultdict(set)
    for r in crawl.films.collect():
        if r.movie_id not in rated_in_store and r.movie_id not in pages:
            askers[r.movie_id].add((r.role, r.person_id))
    want = {m: (f"https://films.example.com/title/{m}/", len(a)) for m, a in askers.items()}
    got = {r.movie_id: (r.url, r.requested_by) for r in jobs.missing_titles(spark, mid_dir).collect()}
    assert got == want


def test_co_director_titles(spark, mid_dir, crawl):
    import re

    pattern = re.compile(r"/name/(nm[0-9]{7,})")
    want = {}
    for r in crawl.fields.where("kind = 'title'").collect():
        ids = []
        for href in r.director_hrefs:
            m = pattern.search(href)
            if m and m.group(1) not in ids:
                ids.append(m.group(1))
        if len(ids) >= 2:
            want[r.page_key] = ids
    got = {r.movie_id: r.directors for r in jobs.co_director_titles(spark, mid_dir).collect()}
    assert got == want


def test_late_arrivals(spark, mid_dir):
    import os

    table = pq.read_table(os.path.join(mid_dir, "crawl_pages.parquet"), columns=["page_id", "fetched_at"]).to_pylist()
    want = {}
    latest = None
    for row in table:
        t = row["fetched_at"]
        if latest is not None and (latest - t).total_seconds() > 3600:
            want[row["page_id"]] = (latest - t).total_seconds()
        latest = t if latest is None or t > latest else latest
    got = {r.page_id: r.lateness_seconds for r in jobs.late_arrivals(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("role", ["actor", "director"])
def test_refresh_on_its_own_output_changes_nothing(spark, mid_dir, role):
    import os

    job = jobs.actor_score_refresh if role == "actor" else jobs.director_score_refresh
    first = job(spark, mid_dir)
    folder = os.path.dirname(os.path.dirname(first.inputFiles()[0]))
    again = job(spark, mid_dir, previous=folder)
    as_map = lambda df: {r.id: (r.actor_name, r.actor_score, r.actor_total_score, r.movie_num) for r in df.collect()}
    assert as_map(again) == as_map(first)
