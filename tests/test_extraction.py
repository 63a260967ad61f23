"""Selectors and column rules on hand-written pages with the site's usual breakage."""

from __future__ import annotations

from decimal import Decimal

import pytest

from cinecrawl.functions.html_fields import page_fields
from cinecrawl.operators import listings, pages, people, titles
from tests.pages import BASE, BROKEN_TITLE, PERSON_PAGE, TIDY_TITLE, crawl_frame


@pytest.fixture(scope="module")
def fields(spark):
    return pages.parsed_pages(crawl_frame(spark)).cache()


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_one_fetch_per_page_earliest_usable(spark):
    chosen = by_key(pages.dedupe_pages(crawl_frame(spark)), "page_key")
    assert chosen["tt0000050"]["page_id"] == 1
    assert chosen["tt0000050"]["fetches"] == 2
    assert chosen["tt0000051"]["page_id"] == 3
    for unusable in ("tt0000053", "tt0000054", "tt0000055"):
        assert unusable not in chosen


def test_title_records(fields):
    rows = by_key(titles.title_extract(fields), "movie_id")
    assert set(rows) == {"tt0000050", "tt0000051", "tt0000052"}
    tidy = rows["tt0000050"]
    assert tidy["name"] == "MadeUp Film"
    assert tidy["score"] == Decimal("7.3")
    assert tidy["release_year"] == 2005
    assert tidy["gross"] == "$1,234,567"
    assert tidy["runtime"] == 95
    assert tidy["aspect_ratio"] == "2.35:1"
    assert tidy["director_id"] == "nm0000001"
    assert (tidy["actor_1_id"], tidy["actor_2_id"], tidy["actor_3_id"]) == ("nm0000003", None, "nm0000004")

    broken = rows["tt0000051"]
    assert broken["name"] == "Tom & Jerry:Return"
    assert broken["score"] is None
    assert broken["release_year"] is None
    assert broken["gross"] is None
    assert broken["runtime"] == 100
    assert broken["aspect_ratio"] is None
    assert broken["director_id"] is None
    assert broken["actor_1_id"] is None

    short = rows["tt0000052"]
    assert (short["name"], short["score"], short["release_year"], short["runtime"]) == (
        "Short", Decimal("10.0"), 2019, 120
    )


def test_title_ratings_any_year(fields):
    rows = {r.movie_id: r.score for r in titles.title_ratings(fields).collect()}
    assert rows == {"tt0000050": Decimal("7.3"), "tt0000051": None, "tt0000052": Decimal("10.0")}


def test_decoys_in_comments_and_scripts_are_ignored():
    raw = page_fields("title", BROKEN_TITLE)
    assert raw["rating_text"] == "7,5"
    assert raw["time_texts"] == ["95 min", "1h 40min"]
    assert raw["title_name"] == "Tom & Jerry:\nReturn"


def test_gross_label_must_contain_gross_colon():
    assert page_fields("title", TIDY_TITLE)["gross_text"] == " $1,234,567  "


def test_person_profiles(fields):
    rows = {r.person_id: r.name for r in people.person_profiles(fields).collect()}
    assert rows == {"nm0000777": "Jane\u00a0Doe ", "nm0000778": ""}


def test_actor_filmography_reads_raw_row_ids(fields):
    rows = sorted((r.person_id, r.pos, r.movie_id) for r in people.actor_filmography(fields).collect())
    assert rows == [
        ("nm0000777", 1, "tt0000010"), ("nm0000777", 2, "tt0000011"), ("nm0000777", 3, "tt0000010"),
    ]


def test_director_filmography_prefers_links_then_row_ids(fields):
    rows = sorted((r.person_id, r.pos, r.movie_id) for r in people.director_filmography(fields).collect())
    assert rows == [
        ("nm0000777", 1, "tt0000021"), ("nm0000777", 2, "tt0000022"),
        ("nm0000778", 1, "tt0000030"), ("nm0000778", 2, "tt0000031"),
    ]
    swapped = sorted(
        (r.person_id, r.pos, r.movie_id)
        for r in people.director_filmography(fields, prefer="row_ids").collect()
    )
    assert swapped[:1] == [("nm0000777", 1, "tt0000020")]


def test_person_fields_without_director_section():
    assert page_fields("person", PERSON_PAGE)["person_name"] == "Jane\u00a0Doe "
    assert page_fields("person", "<p>nothing")["directed_hrefs"] == []


def test_listing_links_and_genre(fields):
    rows = sorted(
        (r.pos, r.genre, r.movie_id, r.url)
        for r in listings.listing_links(fields).where("listing_page_id = 7").collect()
    )
    assert rows == [
        (1, "Sci-Fi", "tt0000100", f"{BASE}/title/tt0000100/?ref_=adv_li_tt"),
        (2, "Sci-Fi", "tt0000101", f"{BASE}/title/tt0000101/"),
    ]


def test_next_page_edges(fields):
    rows = [tuple(r) for r in listings.next_page_edges(fields).collect()]
    assert rows == [(
        f"{BASE}/search/title/?genres=sci-fi&start=1",
        f"{BASE}/search/title/?genres=sci-fi&after=NEXT%3D%3D",
    )]


def test_movie_credits_drop_missing_people(fields):
    credits = titles.movie_credits(titles.title_records(fields)).where("movie_id = 'tt0000050'")
    rows = sorted((r.role, r.slot, r.person_id) for r in credits.collect())
    assert rows == [("actor", 1, "nm0000003"), ("actor", 3, "nm0000004"), ("director", 1, "nm0000001")]


def test_one_python_stage_and_no_html_after_it(fields):
    plan = fields._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    schema_names = set(fields.columns)
    assert "html" not in schema_names


def test_earliest_rows_per_batch():
    import datetime as dt

    import pyarrow as pa

    from cinecrawl.functions.html_fields import earliest_rows

    t = dt.datetime(2026, 3, 2)
    batch = pa.RecordBatch.from_pydict({
        "page_key": ["a", "b", "a", "a", "b"],
        "fetched_at": [t + dt.timedelta(hours=2), t, t + dt.timedelta(hours=1), t + dt.timedelta(hours=1), t],
        "page_id": [1, 9, 5, 4, 8],
    })
    kept = earliest_rows(batch).to_pydict()
    assert sorted(zip(kept["page_key"], kept["page_id"])) == [("a", 4), ("b", 8)]


def test_broken_marked_section_does_not_fail_the_page():
    # Made-up page with a truncated CDATA section before the fields.
    page = '<p><![CD junk> <div class="title_wrapper"><h1>Kept</h1></div><span itemprop="ratingValue">6.1</span>'
    raw = page_fields("title", page)
    assert raw["title_name"] == "Kept"
    assert raw["rating_text"] == "6.1"


FRAGMENTS = [
    "<", ">", "</", "<!--", "-->", "<![CDATA[", "<![CD", "<![", "]]>", "<![if ", "<![endif]>", "<script>",
    "</script>", "&", "&#", "&#x", "&#99999999;", "<div class=", '"', "'", "<!DOCTYPE", "<?xml", "\x00",
    "<a href=", "<h1>", "</h1>", "<p>", "<table>", "<svg><", "=", "<br/>", "</br>", "<!", "<?", "\r\n", " ",
    '<div class="plot_summary_wrapper"><div><div>', '<span itemprop="ratingValue">', '<h4>Gross:</h4>',
    '<h3 class="lister-item-header"><a href="/title/tt1/">', '<div id="filmo-head-director">', "<time>",
]


def test_parser_never_raises():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(st.one_of(st.sampled_from(FRAGMENTS), st.text(max_size=5)), max_size=60))
    def check(parts):
        text = "".join(parts)
        for kind in ("title", "person", "listing"):
            page_fields(kind, text)

    check()


def test_deeply_unclosed_markup_stays_linear():
    import time

    # Made-up page: thousands of unclosed elements followed by stray end tags.
    n = 20000
    page = "<div>" * n + "</span>" * n + "<section>" * n + '<div class="title_wrapper"><h1>Deep</h1></div>'
    start = time.perf_counter()
    assert page_fields("title", page)["title_name"] == "Deep"
    assert time.perf_counter() - start < 5


def test_actor_row_prefixes_are_a_parameter(spark):
    fields = pages.parsed_pages(crawl_frame(spark), actor_prefixes=("actor", "actress"))
    rows = sorted((r.pos, r.movie_id) for r in people.actor_filmography(fields).collect())
    assert rows == [(1, "tt0000002"), (2, "tt0000010"), (3, "tt0000011"), (4, "tt0000010")]


def test_listing_page_drift_on_refetched_listing(spark):
    from cinecrawl.operators import reports
    from tests.pages import at

    # Made-up listing fetched three times: tt0000100 drops off, tt0000103 appears.
    url = f"{BASE}/search/title/?genres=war&start=1"

    def listing(*ids):
        return "".join(f'<h3 class="lister-item-header"><a href="/title/{i}/">x</a></h3>' for i in ids)

    rows = [
        (1, url, at(1), 200, listing("tt0000100", "tt0000101")),
        (2, url + "#top", at(2), 200, listing("tt0000101", "tt0000100")),
        (3, url, at(3), 200, listing("tt0000101", "tt0000103")),
    ]
    fetches = pages.parsed_fetches(crawl_frame(spark, rows), kinds=("listing",))
    got = [(r.page_key, r.fetches, r.distinct_link_sets, r.added, r.removed)
           for r in reports.listing_page_drift(fetches).collect()]
    assert got == [(url, 3, 2, ["tt0000103"], ["tt0000100"])]


def test_many_director_headers_stay_linear():
    import time

    # Made-up person page with thousands of director headers.
    page = "<div>" + '<div id="filmo-head-director"></div>' * 20000 + "</div>"
    start = time.perf_counter()
    assert page_fields("person", page)["directed_hrefs"] == []
    assert time.perf_counter() - start < 5


def test_rating_comes_from_the_first_rating_element_only():
    from cinecrawl.functions.html_fields import parse_html, title_fields

    page = '<span itemprop="ratingValue"></span><span itemprop="ratingValue">7.1</span>'
    assert title_fields(parse_html(page))["rating_text"] is None
