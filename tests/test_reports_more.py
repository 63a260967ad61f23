"""More jobs against plain-Python versions over the mid-size tables: people, ratings, catalog merges
and the approximate reports (within their stated error)."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs


@pytest.fixture(scope="module")
def crawl(spark, mid_dir):
    return CrawlInputs(spark, mid_dir)


def test_extraction_report(spark, mid_dir, crawl):
    want = {}
    title_rows = crawl.titles.collect()
    fields = ("name", "score", "release_year", "gross", "runtime", "aspect_ratio",
              "director_id", "actor_1_id", "actor_2_id", "actor_3_id")
    for f in fields:
        missing = sum(1 for r in title_rows if r[f] is None or str(r[f]) == "")
        want[("title", f)] = (len(title_rows), missing)
    profiles = crawl.profiles.collect()
    with_titles = {r.person_id for r in crawl.films.collect()}
    want[("person", "name")] = (len(profiles), sum(1 for r in profiles if not r.name))
    want[("person", "titles")] = (len(profiles), sum(1 for r in profiles if r.person_id not in with_titles))
    listing_ids = [r.page_id for r in crawl.fields.where("kind = 'listing'").collect()]
    linked = {r.listing_page_id for r in crawl.links.collect()}
    want[("listing", "links")] = (len(listing_ids), sum(1 for i in listing_ids if i not in linked))
    got = {(r.kind, r.field): (r.pages, r.missing) for r in jobs.extraction_report(spark, mid_dir).collect()}
    assert got == want


def test_people_with_filmography_and_name_changes(spark, mid_dir, crawl):
    names = {r.person_id: r.name for r in crawl.profiles.collect()}
    titles = defaultdict(set)
    for r in crawl.films.collect():
        titles[(r.role, r.person_id)].add(r.movie_id)
    want = {k: (names[k[1]], len(v)) for k, v in titles.items() if k[1] in names}
    got = {(r.role, r.person_id): (r.name, r.titles) for r in jobs.people_with_filmography(spark, mid_dir).collect()}
    assert got == want

    want = {}
    for r in crawl.stored_people.collect():
        if r.actor_name and r.id in names and r.actor_name.strip(" ") != names[r.id].strip(" "):
            want[(r.role, r.id)] = (r.actor_name, names[r.id])
    got = {(r.role, r.person_id): (r.stored_name, r.page_name) for r in jobs.person_name_changes(spark, mid_dir).collect()}
    assert got == want


def test_rating_drift_and_stale_ratings(spark, mid_dir, crawl):
    fetches = defaultdict(list)
    for r in crawl.fetch_ratings.collect():
        if r.score is not None:
            fetches[r.movie_id].append(((r.fetched_at, r.page_id), r.score))
    want = {}
    for m, rows in fetches.items():
        rows.sort()
        values = [s for _, s in rows]
        if len(set(values)) >= 2:
            want[m] = (values[0], values[-1], min(values), max(values), len(set(values)), len(values))
    got = {r.movie_id: (r.first_score, r.last_score, r.min_score, r.max_score, r.distinct_scores, r.fetches)
           for r in jobs.rating_drift(spark, mid_dir).collect()}
    assert got == want

    latest = {m: (max(rows)[1], max(rows)[0][0]) for m, rows in fetches.items()}
    want = {}
    for r in crawl.stored_movies.collect():
        if r.id not in latest:
            continue
        stored = None if r.score == -1 else Decimal(str(r.score)).quantize(Decimal("0.1"))
        page, seen = latest[r.id]
        if stored != page:
            want[r.id] = (stored, page, seen)
    got = {r.movie_id: (r.stored_score, r.page_score, r.seen_at) for r in jobs.stale_stored_ratings(spark, mid_dir).collect()}
    assert got == want


def test_top_people(spark, mid_dir, crawl):
    from cinecrawl.operators import scores

    names = {r.person_id: r.name for r in crawl.profiles.collect()}
    rows = [r for r in scores.person_scores(crawl.resolved).collect() if r.movie_num >= 3]
    want = {}
    for role in {r.role for r in rows}:
        ranked = sorted((r for r in rows if r.role == role), key=lambda r: (-r.avg_score, r.person_id))[:20]
        for rank, r in enumerate(ranked, start=1):
            want[(role, rank)] = (r.person_id, names.get(r.person_id), r.movie_num, r.avg_score)
    got = {(r.role, r.rank): (r.person_id, r.name, r.movie_num, r.avg_score) for r in jobs.top_people(spark, mid_dir).collect()}
    assert got == want


def test_movie_features_and_stubs(spark, mid_dir, crawl):
    catalog = crawl.catalog.collect()
    merged = {(r.role, r.person_id): r for r in jobs.merge_scores(spark, mid_dir).collect()}

    def details(role, pid):
        r = merged.get((role, pid)) if pid else None
        return (r.name, r.movie_num, r.avg_score) if r else (None, None, None)

    want = {}
    for m in catalog:
        row = [m.name, m.genres, m.score, m.release_year, m.runtime]
        row += details("director", m.director_id)
        for a in (m.actor_1_id, m.actor_2_id, m.actor_3_id):
            row += details("actor", a)
        want[m.movie_id] = tuple(row)
    cols = ["name", "genres", "score", "release_year", "runtime", "director_name", "director_movie_num", "director_avg"]
    cols += [f"actor_{k}_{c}" for k in (1, 2, 3) for c in ("name", "movie_num", "avg")]
    got = {r.movie_id: tuple(r[c] for c in cols) for r in jobs.movie_features(spark, mid_dir).collect()}
    assert got == want

    stored = {(r.role, r.id) for r in crawl.stored_people.collect()}
    credited = set()
    for m in catalog:
        if m.director_id:
            credited.add(("director", m.director_id))
        credited |= {("actor", a) for a in (m.actor_1_id, m.actor_2_id, m.actor_3_id) if a}
    got = {(r.role, r.person_id) for r in jobs.person_stubs(spark, mid_dir).collect()}
    assert got == credited - stored


def test_catalog_diff_and_insert_new(spark, mid_dir, crawl):
    from cinecrawl.operators.catalog import COMPARED_FIELDS, read_stored_catalog

    mine = {r.movie_id: r for r in crawl.catalog.collect()}
    theirs = {r.movie_id: r for r in read_stored_catalog(crawl.stored_movies).collect()}
    want = {}
    for m in set(mine) | set(theirs):
        if m not in theirs:
            want[m] = ("new", [])
        elif m not in mine:
            want[m] = ("stored_only", [])
        else:
            changed = sorted(f for f in COMPARED_FIELDS if mine[m][f] != theirs[m][f])
            want[m] = ("changed", changed) if changed else ("same", [])
    got = {r.movie_id: (r.status, r.changed_fields) for r in jobs.catalog_diff(spark, mid_dir).collect()}
    assert got == want
    got = {r.movie_id for r in jobs.insert_new_movies(spark, mid_dir).collect()}
    assert got == set(mine) - set(theirs)


def test_approximate_reports_within_their_error(spark, mid_dir, crawl):
    from cinecrawl.operators import pages
    from cinecrawl.sources import tables

    exact = defaultdict(set)
    for r in pages.with_page_class(tables.read_pages(spark, mid_dir)).where("allowed").collect():
        exact[(r.fetched_at.date(), r.kind)].add(r.page_key)
    got = {(r.day, r.kind): r.pages for r in jobs.approx_daily_distinct_pages(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v), k

    catalog = crawl.catalog.collect()
    people = defaultdict(set)
    for m in catalog:
        credits = [("director", m.director_id)] + [("actor", a) for a in (m.actor_1_id, m.actor_2_id, m.actor_3_id)]
        for role, pid in credits:
            if pid:
                for g in m.genres:
                    people[(g, role)].add(pid)
    got = {(r.genre, r.role): r.people for r in jobs.approx_people_per_genre(spark, mid_dir).collect()}
    assert set(got) == set(people)
    for k, v in people.items():
        assert abs(got[k] - len(v)) <= 0.05 * len(v), k

    scores = defaultdict(list)
    for m in catalog:
        if m.score is not None:
            for g in m.genres:
                scores[g].append(float(m.score))
    for r in jobs.approx_score_quantiles(spark, mid_dir).collect():
        values = sorted(scores[r.genre])
        n = len(values)
        assert r.rated == n
        for q, got_value in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert got_value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == got_value]
            target = q * n
            assert min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n) + 1, (r.genre, q)


def test_crawl_health_daily(spark, mid_dir):
    from cinecrawl.operators import pages
    from cinecrawl.sources import tables

    rows = pages.with_page_class(tables.read_pages(spark, mid_dir)).collect()
    late = {r.page_id for r in jobs.late_arrivals(spark, mid_dir).collect()}
    per_day = defaultdict(lambda: [0, 0, 0, 0])
    firsts = {}
    for r in rows:
        day = r.fetched_at.date()
        acc = per_day[day]
        acc[0] += 1
        acc[3] += r.page_id in late
        if r.http_status == 200 and r.html is not None and r.allowed:
            acc[1] += 1
            key = (r.page_key, r.html)
            order = (r.fetched_at, r.page_id)
            if key not in firsts or order < firsts[key][0]:
                firsts[key] = (order, day)
    originals = defaultdict(int)
    for _, day in firsts.values():
        originals[day] += 1
    want = {
        day: (n, usable / n, ((usable - originals[day]) / usable) if usable else None, lateness / n)
        for day, (n, usable, _, lateness) in per_day.items()
    }
    got = {r.day: (r.fetches, r.usable_share, r.repeated_share, r.late_share)
           for r in jobs.crawl_health_daily(spark, mid_dir).collect()}
    assert set(got) == set(want)
    for day, w in want.items():
        g = got[day]
        assert g[0] == w[0]
        for a, b in zip(g[1:], w[1:]):
            assert (a is None and b is None) or a == pytest.approx(b)


def test_catalog_upsert_on_the_crawl(spark, mid_dir, crawl):
    stored = {r.id: r for r in crawl.stored_movies.collect()}
    catalog = {r.movie_id: r for r in crawl.catalog.collect()}
    want = {}
    for movie_id, r in stored.items():
        genres = sorted(set(catalog[movie_id].genres)) if movie_id in catalog else []
        want[movie_id] = (r.name, r.score, r.release_date, r.runtime, r.gross, genres)
    for movie_id, m in catalog.items():
        if movie_id in stored:
            continue
        want[movie_id] = (
            m.name if m.name is not None else "Error",
            float(m.score) if m.score is not None else -1.0,
            str(m.release_year), m.runtime if m.runtime is not None else -1,
            m.gross if m.gross is not None else "-1", sorted(set(m.genres)),
        )
    got = {r.id: (r.name, r.score, r.release_date, r.runtime, r.gross, r.genres)
           for r in jobs.catalog_upsert(spark, mid_dir).collect()}
    assert got == want


def test_title_rating_sources(spark, mid_dir, crawl):
    stored = {r.id: (None if r.score == -1 else Decimal(str(r.score)).quantize(Decimal("0.1")))
              for r in crawl.stored_movies.collect()}
    latest = {}
    for r in crawl.fetch_ratings.collect():
        if r.score is not None and (r.movie_id not in latest or (r.fetched_at, r.page_id) > latest[r.movie_id][0]):
            latest[r.movie_id] = ((r.fetched_at, r.page_id), r.score)
    want = {}
    for m in crawl.catalog.collect():
        s, c = stored.get(m.movie_id), m.score
        l = latest.get(m.movie_id, (None, None))[1]
        used = "store" if s is not None else ("page" if c is not None else None)
        want[m.movie_id] = (s, c, l, used, len({v for v in (s, c, l) if v is not None}) <= 1)
    got = {r.movie_id: (r.stored_score, r.chosen_score, r.latest_score, r.used, r.agree)
           for r in jobs.title_rating_sources(spark, mid_dir).collect()}
    assert got == want


def test_listing_page_drift(spark, mid_dir, crawl):
    import re

    pattern = re.compile(r"/title/(tt[0-9]+)(?=[/?#]|$)")
    per_page = defaultdict(list)
    for r in crawl.listing_fetches.collect():
        ids = sorted({m.group(1) for m in (pattern.search(h) for h in r.title_hrefs) if m})
        per_page[r.page_key].append(((r.fetched_at, r.page_id), ids))
    want = {}
    for key, fetches in per_page.items():
        fetches.sort()
        sets = {tuple(ids) for _, ids in fetches}
        if len(sets) >= 2:
            first, last = set(fetches[0][1]), set(fetches[-1][1])
            want[key] = (len(fetches), len(sets), sorted(last - first), sorted(first - last))
    got = {r.page_key: (r.fetches, r.distinct_link_sets, sorted(r.added), sorted(r.removed))
           for r in jobs.listing_page_drift(spark, mid_dir).collect()}
    assert got == want
