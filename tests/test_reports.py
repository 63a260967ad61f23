"""Catalog and crawl reports against plain-Python versions over the mid-size tables.

Each expected value is computed in Python from the same intermediate tables
(catalog, links, chosen pages, filmographies) the job reads, so these check
the report logic itself: grouping, counting, ranking and tie rules.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cinecrawl.operators import listings, people, pages, scores, titles
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.sources import tables


@pytest.fixture(scope="module")
def crawl(spark, mid_dir):
    return CrawlInputs(spark, mid_dir)


@pytest.fixture(scope="module")
def catalog_rows(crawl):
    return crawl.catalog.collect()


def mean(values):
    values = [v for v in values if v is not None]
    return float(sum(values)) / len(values) if values else None


def approx_map(got, want):
    assert set(got) == set(want)
    for k, w in want.items():
        g = got[k]
        assert len(g) == len(w), k
        for a, b in zip(g, w):
            if isinstance(b, float):
                assert a == pytest.approx(b, rel=1e-12), k
            else:
                assert a == b, k


def test_genre_summary(spark, mid_dir, catalog_rows):
    groups = defaultdict(list)
    for r in catalog_rows:
        for g in r.genres:
            groups[g].append(r)
    want = {
        g: (len(rs), sum(r.score is not None for r in rs), mean([r.score for r in rs]),
            mean([r.runtime for r in rs]), min(r.release_year for r in rs), max(r.release_year for r in rs))
        for g, rs in groups.items()
    }
    got = {r.genre: (r.movies, r.rated, r.avg_score, r.avg_runtime, r.first_year, r.last_year)
           for r in jobs.genre_summary(spark, mid_dir).collect()}
    approx_map(got, want)


def test_year_genre_counts(spark, mid_dir, catalog_rows):
    groups = defaultdict(list)
    for r in catalog_rows:
        for g in r.genres:
            groups[(r.release_year, g)].append(r.score)
    want = {k: (len(v), mean(v)) for k, v in groups.items()}
    got = {(r.release_year, r.genre): (r.movies, r.avg_score) for r in jobs.year_genre_counts(spark, mid_dir).collect()}
    approx_map(got, want)


def test_top_movies_per_genre(spark, mid_dir, catalog_rows):
    groups = defaultdict(list)
    for r in catalog_rows:
        if r.score is not None:
            for g in r.genres:
                groups[g].append(r)
    want = {}
    for g, rs in groups.items():
        for rank, r in enumerate(sorted(rs, key=lambda r: (-r.score, r.movie_id))[:10], start=1):
            want[(g, rank)] = (r.movie_id, r.name, r.score)
    got = {(r.genre, r.rank): (r.movie_id, r.name, r.score) for r in jobs.top_movies_per_genre(spark, mid_dir).collect()}
    assert got == want


def test_top_grossing_movies(spark, mid_dir, catalog_rows):
    import re

    pattern = re.compile(r"\A\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\Z")
    groups = defaultdict(list)
    for r in catalog_rows:
        if r.gross is not None and pattern.match(r.gross):
            groups[r.release_year].append((int(r.gross[1:].replace(",", "")), r))
    want = {}
    for y, rs in groups.items():
        for rank, (amount, r) in enumerate(sorted(rs, key=lambda x: (-x[0], x[1].movie_id))[:5], start=1):
            want[(y, rank)] = (r.movie_id, r.name, amount)
    got = {(r.release_year, r.rank): (r.movie_id, r.name, r.amount) for r in jobs.top_grossing_movies(spark, mid_dir).collect()}
    assert got == want


def _actors(r):
    return sorted({a for a in (r.actor_1_id, r.actor_2_id, r.actor_3_id) if a is not None})


def test_co_star_and_director_pairs(spark, mid_dir, catalog_rows):
    pairs = Counter()
    for r in catalog_rows:
        for a, b in combinations(_actors(r), 2):
            pairs[(a, b)] += 1
    want = {k: (v,) for k, v in pairs.items() if v >= 2}
    got = {(r.actor_a, r.actor_b): (r.movies,) for r in jobs.co_star_pairs(spark, mid_dir).collect()}
    assert got == want

    shared = defaultdict(list)
    for r in catalog_rows:
        if r.director_id is None:
            continue
        for a in _actors(r):
            shared[(r.director_id, a)].append(r.score)
    want = {k: (len(v), mean(v)) for k, v in shared.items() if len(v) >= 2}
    got = {(r.director_id, r.actor_id): (r.movies, r.avg_score) for r in jobs.director_actor_pairs(spark, mid_dir).collect()}
    approx_map(got, want)


def test_genre_pairs_and_movie_genres(spark, mid_dir, crawl):
    links = crawl.links.collect()
    genres = defaultdict(set)
    listing_pages = defaultdict(set)
    for r in links:
        genres[r.movie_id].add(r.genre)
        listing_pages[r.movie_id].add(r.listing_page_id)
    got = {r.movie_id: (r.genres, r.listings) for r in jobs.movie_genres(spark, mid_dir).collect()}
    assert got == {m: (sorted(g), len(listing_pages[m])) for m, g in genres.items()}
    pairs = Counter(p for g in genres.values() for p in combinations(sorted(g), 2))
    got = {(r.genre_a, r.genre_b): r.movies for r in jobs.genre_pairs(spark, mid_dir).collect()}
    assert got == dict(pairs)


def test_listing_coverage(spark, mid_dir, crawl):
    links = crawl.links.collect()
    years = {r.movie_id: r.release_year for r in crawl.titles.collect()}
    per_genre = defaultdict(list)
    for r in links:
        per_genre[r.genre].append(r)
    want = {}
    for g, rs in per_genre.items():
        ids = {r.movie_id for r in rs}
        fetched = {m for m in ids if m in years}
        in_years = {m for m in fetched if years[m] is not None and 2000 <= years[m] <= 2019}
        want[g] = (len({r.listing_page_id for r in rs}), len(rs), len(ids), len(fetched), len(in_years))
    got = {r.genre: (r.listing_pages, r.links, r.titles, r.fetched, r.in_years)
           for r in jobs.listing_coverage(spark, mid_dir).collect()}
    assert got == want


def test_crawl_frontier(spark, mid_dir, crawl):
    missing = {r.url for r in scores.missing_titles(crawl.films, crawl.stored_movies, crawl.chosen).collect()}
    chosen = crawl.chosen.collect()
    person_pages = {r.page_key for r in chosen if r.kind == "person"}
    listing_urls = {r.url for r in chosen if r.kind == "listing"}
    pending = {r.url for r in people.pending_people(crawl.stored_people).collect() if r.person_id not in person_pages}
    next_urls = {r.next_url for r in crawl.edges.collect() if r.next_url not in listing_urls}
    want = {}
    for reason, urls in (("listing", next_urls), ("person", pending), ("title", missing)):
        for u in urls:
            want[u] = reason
    got = {r.url: r.reason for r in jobs.crawl_frontier(spark, mid_dir).collect()}
    assert got == want


def test_person_credit_counts(spark, mid_dir, crawl, catalog_rows):
    billed = defaultdict(set)
    for r in catalog_rows:
        if r.director_id:
            billed[("director", r.director_id)].add(r.movie_id)
        for a in (r.actor_1_id, r.actor_2_id, r.actor_3_id):
            if a:
                billed[("actor", a)].add(r.movie_id)
    listed = defaultdict(set)
    for r in crawl.films.collect():
        listed[(r.role, r.person_id)].add(r.movie_id)
    with_page = {r.person_id for r in crawl.profiles.collect()}
    want = {}
    for key in set(billed) | set(listed):
        b, l = billed.get(key, set()), listed.get(key, set())
        not_listed = len(b - l) if key[1] in with_page else 0
        want[key] = (len(b), len(l), not_listed)
    got = {(r.role, r.person_id): (r.billed, r.listed, r.billed_not_listed)
           for r in jobs.person_credit_counts(spark, mid_dir).collect()}
    assert got == want


def test_filmography_coverage(spark, mid_dir, crawl):
    first = {}
    for r in crawl.resolved.collect():
        first.setdefault((r.role, r.person_id, r.movie_id), r.source)
    per = defaultdict(Counter)
    for (role, person, _), source in first.items():
        per[(role, person)][source] += 1
    want = {}
    for k, c in per.items():
        total = sum(c.values())
        want[k] = (total, c["store"], c["page"], c[None], (c["store"] + c["page"]) / total)
    got = {(r.role, r.person_id): (r.titles, r.from_store, r.from_page, r.unrated, r.coverage)
           for r in jobs.filmography_coverage(spark, mid_dir).collect()}
    approx_map(got, want)


def test_dead_and_unlisted_titles(spark, mid_dir, crawl):
    classified = pages.with_page_class(tables.read_pages(spark, mid_dir)).where("kind = 'title'").collect()
    usable = defaultdict(bool)
    statuses = defaultdict(set)
    for r in classified:
        usable[r.page_key] |= bool(r.http_status == 200 and r.html is not None and r.allowed)
        statuses[r.page_key].add(r.http_status)
    link_genres = defaultdict(set)
    for r in crawl.links.collect():
        link_genres[r.movie_id].add(r.genre)
    want = {m: (sorted(statuses[m]), sorted(g)) for m, g in link_genres.items() if m in statuses and not usable[m]}
    got = {r.movie_id: (r.statuses, r.genres) for r in jobs.dead_title_links(spark, mid_dir).collect()}
    assert got == want

    want = {(r.movie_id, r.page_id, r.release_year) for r in crawl.titles.collect() if r.movie_id not in link_genres}
    got = {(r.movie_id, r.page_id, r.release_year) for r in jobs.unlisted_title_pages(spark, mid_dir).collect()}
    assert got == want


def test_next_page_edges_only_from_listings(crawl):
    assert all(r.kind == "listing" for r in crawl.fields.join(crawl.edges, "url").select("kind").collect())
    assert listings.next_page_edges(crawl.fields).count() == crawl.edges.count()
    assert titles.title_extract(crawl.fields).count() == crawl.titles.count()
