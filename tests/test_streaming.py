"""Streaming jobs resumed across a restart give the batch result over all pages.

The crawl is split into two files by row order; the second holds the rows
that arrive late with early fetch times. Each job runs over the first file,
stops, and resumes from its checkpoint once the second file lands.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cinecrawl.operators import pages as page_ops
from cinecrawl.operators import scores
from cinecrawl.plans import jobs, streams
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.sources import tables
from cinecrawl.streaming import jobs as stream_jobs
from cinecrawl.streaming.output import STATE_PROVIDER, newest_rows, write_batches
from cinecrawl.streaming.source import read_pages_stream
from tests.compare import _norm


ARROW_PAGES = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("http_status", pa.int32()), ("html", pa.string()),
])


def rows_of(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def split_crawl(small_dir, tmp_path_factory):
    table = pq.read_table(os.path.join(small_dir, "crawl_pages.parquet"))
    half = table.num_rows // 2
    folder = tmp_path_factory.mktemp("page-stream")
    first = folder / "crawl_pages_1.parquet"
    second = folder / "crawl_pages_2.parquet"
    pq.write_table(table.slice(0, half), first)

    def land_second():
        if not second.exists():
            pq.write_table(table.slice(half), second)

    return str(folder), land_second


def run_twice(spark, split_crawl, tmp_path, job, *args):
    folder, land_second = split_crawl
    location = str(tmp_path / "state")
    job(read_pages_stream(spark, folder), *args, location) if args else job(read_pages_stream(spark, folder), location)
    land_second()
    if args:
        return job(read_pages_stream(spark, folder), *args, location)
    return job(read_pages_stream(spark, folder), location)


def test_stream_dedupe_equals_batch(spark, small_dir, split_crawl, tmp_path):
    got = run_twice(spark, split_crawl, tmp_path, stream_jobs.stream_dedupe_pages)
    want = page_ops.dedupe_pages(tables.read_pages(spark, small_dir))
    assert rows_of(got, want.columns) == rows_of(want)


def test_stream_catalog_equals_batch(spark, small_dir, split_crawl, tmp_path):
    got = run_twice(spark, split_crawl, tmp_path, stream_jobs.catalog_stream_ingest)
    want = CrawlInputs(spark, small_dir, kinds=("title", "listing")).catalog
    assert rows_of(got, want.columns) == rows_of(want)


def test_stream_scores_equal_batch(spark, small_dir, split_crawl, tmp_path):
    stored = tables.read_stored_movies(spark, small_dir)
    got = run_twice(spark, split_crawl, tmp_path, stream_jobs.score_stream_update, stored)
    want = scores.person_scores(CrawlInputs(spark, small_dir, kinds=("title", "person")).resolved)
    assert rows_of(got, want.columns) == rows_of(want)


def test_stream_latest_ratings(spark, small_dir, split_crawl, tmp_path):
    got = {r.movie_id: r.score for r in run_twice(spark, split_crawl, tmp_path, stream_jobs.stream_latest_ratings).collect()}
    fetches = CrawlInputs(spark, small_dir).fetch_ratings.where("score IS NOT NULL").collect()
    latest = {}
    for r in fetches:
        key = (r.fetched_at, r.page_id)
        if r.movie_id not in latest or key > latest[r.movie_id][0]:
            latest[r.movie_id] = (key, r.score)
    assert got == {k: v for k, (_, v) in latest.items()}


def test_stream_hourly_counts(spark, small_dir, split_crawl, tmp_path):
    got = run_twice(spark, split_crawl, tmp_path, stream_jobs.stream_hourly_fetches)
    classified = page_ops.with_page_class(tables.read_pages(spark, small_dir)).collect()
    want = {}
    for r in classified:
        hour = r.fetched_at.replace(minute=0, second=0, microsecond=0)
        ok = r.http_status == 200 and r.html is not None
        n, good, bad = want.get((hour, r.kind), (0, 0, 0))
        want[(hour, r.kind)] = (n + 1, good + ok, bad + (not ok))
    assert {(r.window_start, r.kind): (r.fetches, r.ok, r.failed) for r in got.collect()} == want


def test_stream_quarantine_equals_batch(spark, small_dir, split_crawl, tmp_path):
    got = run_twice(spark, split_crawl, tmp_path, stream_jobs.stream_page_quarantine)
    want = page_ops.page_quarantine(tables.read_pages(spark, small_dir))
    assert rows_of(got, want.columns) == rows_of(want)


@pytest.fixture(scope="module")
def parts_dir(small_dir, tmp_path_factory):
    """The smallest tables with ``crawl_pages.parquet`` as a folder of part files."""
    folder = tmp_path_factory.mktemp("page-parts")
    pages = folder / "crawl_pages.parquet"
    pages.mkdir()
    table = pq.read_table(os.path.join(small_dir, "crawl_pages.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), pages / "part-0.parquet")
    pq.write_table(table.slice(half), pages / "part-1.parquet")
    pq.write_table(pq.read_table(os.path.join(small_dir, "stored_movies.parquet")), folder / "stored_movies.parquet")
    return str(folder)


def test_catalog_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.catalog_stream_ingest(spark, parts_dir)
    want = CrawlInputs(spark, small_dir, kinds=("title", "listing")).catalog
    assert rows_of(got, want.columns) == rows_of(want)


def test_score_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.score_stream_update(spark, parts_dir)
    want = scores.person_scores(CrawlInputs(spark, small_dir, kinds=("title", "person")).resolved)
    assert rows_of(got, want.columns) == rows_of(want)


def test_dedupe_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.stream_dedupe_pages(spark, parts_dir)
    want = page_ops.dedupe_pages(tables.read_pages(spark, small_dir))
    assert rows_of(got, want.columns) == rows_of(want)


def test_hourly_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.stream_hourly_fetches(spark, parts_dir)
    want = streams.stream_hourly_fetches(spark, small_dir)
    assert rows_of(got) == rows_of(want)
    assert sum(r.fetches for r in got.collect()) == tables.read_pages(spark, small_dir).count()


def test_ratings_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.stream_latest_ratings(spark, parts_dir)
    rated = CrawlInputs(spark, small_dir).fetch_ratings.where("score IS NOT NULL")
    assert {r.movie_id for r in got.collect()} == {r.movie_id for r in rated.collect()}
    assert rows_of(got) == rows_of(streams.stream_latest_ratings(spark, small_dir))


def test_quarantine_stream_reads_a_folder_of_parts(spark, small_dir, parts_dir):
    got = streams.stream_page_quarantine(spark, parts_dir)
    want = page_ops.page_quarantine(tables.read_pages(spark, small_dir))
    assert rows_of(got, want.columns) == rows_of(want)


def test_batch_catalog_job_returns_the_written_catalog(spark, small_dir):
    movies = jobs.movie_catalog_build(spark, small_dir)
    want = CrawlInputs(spark, small_dir, kinds=("title", "listing")).catalog
    assert rows_of(movies, want.columns) == rows_of(want)


def test_replayed_batch_writes_the_same_rows(spark, tmp_path):
    location = str(tmp_path / "table")
    write = write_batches(location)
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2), (None, 3)]]):
        for _ in range(2):
            write(spark.createDataFrame(rows, "k string, v int"), batch_id)
    assert {r.k: r.v for r in newest_rows(spark, location, ["k"]).collect()} == {"a": 2, "b": 1, None: 3}


def test_score_stream_follows_replaced_pages(spark, tmp_path):
    from cinecrawl.schemas import CRAWL_PAGES
    from tests.pages import BASE, at

    # Made-up pages: two actors, one title rated on two fetches, one person page fetched twice.
    def person(*ids):
        rows = "".join(f'<div id="actor-{i}"></div>' for i in ids)
        return f'<span class="itemprop">P</span>{rows}'

    def title(score):
        return f'<div class="title_wrapper"><h1>T</h1></div><span itemprop="ratingValue">{score}</span>'

    batches = [
        [(1, f"{BASE}/name/nm0000001/", at(50), 200, person("tt0000001", "tt0000002")),
         (2, f"{BASE}/name/nm0000002/", at(50), 200, person("tt0000001")),
         (3, f"{BASE}/title/tt0000001/", at(50), 200, title("8.0")),
         (4, f"{BASE}/title/tt0000002/", at(50), 200, title("6.0"))],
        # An earlier fetch of tt0000001 arrives late: its rating replaces 8.0 for both actors.
        [(5, f"{BASE}/title/tt0000001/", at(10), 200, title("4.0"))],
        # An earlier fetch of nm0000002 arrives late and lists nothing: that score goes away.
        [(6, f"{BASE}/name/nm0000002/", at(5), 200, person())],
    ]
    folder = tmp_path / "pages"
    folder.mkdir()
    stored = spark.createDataFrame([], "id string, score double")
    location = str(tmp_path / "state")
    results = []
    for n, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist([dict(zip(CRAWL_PAGES.fieldNames(), r)) for r in rows], schema=ARROW_PAGES),
                       folder / f"crawl_pages_{n}.parquet")
        out = stream_jobs.score_stream_update(read_pages_stream(spark, str(folder)), stored, location)
        results.append({(r.role, r.person_id): (r.movie_num, float(r.score_sum)) for r in out.collect()})
    assert results[0] == {("actor", "nm0000001"): (2, 14.0), ("actor", "nm0000002"): (1, 8.0)}
    assert results[1] == {("actor", "nm0000001"): (2, 10.0), ("actor", "nm0000002"): (1, 4.0)}
    assert results[2] == {("actor", "nm0000001"): (2, 10.0)}


def test_stream_scores_equal_batch_over_many_batches(spark, small_dir, tmp_path, request):
    # A session that was not set up for it still gets the state store that the stream needs.
    before = spark.conf.get(STATE_PROVIDER)
    request.addfinalizer(lambda: spark.conf.set(STATE_PROVIDER, before))
    spark.conf.unset(STATE_PROVIDER)
    table = pq.read_table(os.path.join(small_dir, "crawl_pages.parquet"))
    folder = tmp_path / "pages"
    folder.mkdir()
    step = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"crawl_pages_{i}.parquet")
    stored = tables.read_stored_movies(spark, small_dir)
    got = stream_jobs.score_stream_update(
        read_pages_stream(spark, str(folder), max_files_per_trigger=1), stored, str(tmp_path / "state")
    )
    want = scores.person_scores(CrawlInputs(spark, small_dir, kinds=("title", "person")).resolved)
    assert rows_of(got, want.columns) == rows_of(want)


def test_catalog_stream_follows_replaced_pages(spark, tmp_path):
    from cinecrawl.schemas import CRAWL_PAGES
    from cinecrawl.streaming.jobs import catalog_stream_stubs
    from tests.pages import BASE, at

    # Made-up pages: two listings, two titles, and late earlier fetches that replace them.
    def listing(*ids):
        return "".join(f'<h3 class="lister-item-header"><a href="/title/{i}/">x</a></h3>' for i in ids)

    def title(year, star):
        return (f'<div class="title_wrapper"><h1>T</h1></div><div id="titleYear"><a>{year}</a></div>'
                f'<div class="plot_summary_wrapper"><div><div></div><div><a href="/name/nm0000009/">D</a></div>'
                f'<div></div><div><a href="/name/{star}/">S</a></div></div></div>')

    comedy = f"{BASE}/search/title/?genres=comedy&start=1"
    drama = f"{BASE}/search/title/?genres=drama&start=1"
    batches = [
        # A title page before any listing links it: no catalog row yet.
        [(1, f"{BASE}/title/tt0000001/", at(50), 200, title(2005, "nm0000001"))],
        [(2, comedy, at(50), 200, listing("tt0000001", "tt0000002")),
         (3, drama, at(50), 200, listing("tt0000001")),
         (4, f"{BASE}/title/tt0000002/", at(50), 200, title(2010, "nm0000002"))],
        # Earlier fetches arrive late: the comedy listing lost tt0000001, and tt0000002 was from 1999.
        [(5, comedy, at(5), 200, listing("tt0000002")),
         (6, f"{BASE}/title/tt0000002/", at(5), 200, title(1999, "nm0000003"))],
    ]
    folder = tmp_path / "pages"
    folder.mkdir()
    location = str(tmp_path / "state")
    results, stubs = [], []
    for n, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist([dict(zip(CRAWL_PAGES.fieldNames(), r)) for r in rows], schema=ARROW_PAGES),
                       folder / f"crawl_pages_{n}.parquet")
        out = stream_jobs.catalog_stream_ingest(read_pages_stream(spark, str(folder)), location)
        results.append({r.movie_id: (r.genres, r.release_year, r.actor_1_id) for r in out.collect()})
        stubs.append({(r.role, r.person_id) for r in catalog_stream_stubs(spark, location).collect()})
    assert results[0] == {}
    assert results[1] == {"tt0000001": (["Comedy", "Drama"], 2005, "nm0000001"),
                          "tt0000002": (["Comedy"], 2010, "nm0000002")}
    assert results[2] == {"tt0000001": (["Drama"], 2005, "nm0000001")}
    assert stubs[1] == {("director", "nm0000009"), ("actor", "nm0000001"), ("actor", "nm0000002")}
    assert stubs[2] == {("director", "nm0000009"), ("actor", "nm0000001")}


def test_stream_catalog_equals_batch_over_many_batches(spark, small_dir, tmp_path):
    table = pq.read_table(os.path.join(small_dir, "crawl_pages.parquet"))
    folder = tmp_path / "pages"
    folder.mkdir()
    step = table.num_rows // 4 + 1
    for i in range(4):
        pq.write_table(table.slice(i * step, step), folder / f"crawl_pages_{i}.parquet")
    got = stream_jobs.catalog_stream_ingest(
        read_pages_stream(spark, str(folder), max_files_per_trigger=1), str(tmp_path / "state")
    )
    want = CrawlInputs(spark, small_dir, kinds=("title", "listing")).catalog
    assert rows_of(got, want.columns) == rows_of(want)


def test_hourly_counts_with_a_watermark_drop_rows_behind_it(spark, tmp_path):
    from cinecrawl.schemas import CRAWL_PAGES
    from tests.pages import BASE, at

    # Made-up fetches: two hours of rows, then a row three hours older than the newest.
    batches = [
        [(1, f"{BASE}/title/tt0000001/", at(240), 200, "<p>"), (2, f"{BASE}/title/tt0000002/", at(300), 503, None)],
        [(3, f"{BASE}/title/tt0000003/", at(100), 200, "<p>")],
    ]
    results = {}
    for lateness in (None, "1 hour"):
        folder = tmp_path / f"pages-{lateness is not None}"
        folder.mkdir()
        location = str(tmp_path / f"state-{lateness is not None}")
        for n, rows in enumerate(batches):
            pq.write_table(pa.Table.from_pylist([dict(zip(CRAWL_PAGES.fieldNames(), r)) for r in rows], schema=ARROW_PAGES),
                           folder / f"crawl_pages_{n}.parquet")
            out = stream_jobs.stream_hourly_fetches(read_pages_stream(spark, str(folder)), location, lateness)
        results[lateness] = {(r.window_start.hour, r.kind): (r.fetches, r.ok, r.failed) for r in out.collect()}
    assert results[None] == {(1, "title"): (1, 1, 0), (4, "title"): (1, 1, 0), (5, "title"): (1, 0, 1)}
    assert results["1 hour"] == {(4, "title"): (1, 1, 0), (5, "title"): (1, 0, 1)}
