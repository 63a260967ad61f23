"""Column rules on single odd values: ids, names, ratings, years, gross, runtime, aspect ratio, genre."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinecrawl.functions import fields, urls


def one(spark, column, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(column(F.col("v")).alias("out")).first().out


@pytest.mark.parametrize("href,want", [
    ("/title/tt0000101/?ref_=list", "tt0000101"),
    ("/title/tt0000101", "tt0000101"),
    ("/title/tt1x/", None),
])
def test_title_ids(spark, href, want):
    assert one(spark, urls.title_id_of_href, href) == want


@pytest.mark.parametrize("href,want", [
    ("/name/nm12345678/", "nm12345678"),
    ("/name/nm123/", None),
    ("fullcredits/", None),
])
def test_person_ids(spark, href, want):
    assert one(spark, urls.person_id_of_href, href) == want


@pytest.mark.parametrize("raw,want", [
    ("Low\u00a0Tide \n", "LowTide "),
    ("Tab\tbed", "Tabbed"),
])
def test_names(spark, raw, want):
    assert one(spark, fields.clean_name, raw) == want


@pytest.mark.parametrize("raw,want", [
    ("7.5", Decimal("7.5")), ("7.25", Decimal("7.3")), ("7,5", None), ("", None), ("10", Decimal("10.0")),
    ("-1", None), (" 7.5", None),
])
def test_scores(spark, raw, want):
    assert one(spark, fields.score_value, raw) == want


@pytest.mark.parametrize("raw,want", [("2005", 2005), (" 2005", None), ("2005\n", None), ("05", None)])
def test_years(spark, raw, want):
    assert one(spark, fields.year_value, raw) == want


@pytest.mark.parametrize("raw,want", [("\n $1,234\u00a0", "$1,234"), (" ", None), ("$5", "$5")])
def test_gross(spark, raw, want):
    assert one(spark, fields.gross_value, raw) == want


@pytest.mark.parametrize("times,want", [
    (["1h 35min", "96 min"], 96),
    (["1h 35min"], 95),
    (["2h"], 120),
    (["45min"], 45),
    (["1h 35min", "95 min", "110 min"], 95),
    (["95 min", "1h 35min"], 95),
    (["24h", "1,440 min"], None),
    ([], None),
])
def test_runtime(spark, times, want):
    assert one(spark, fields.runtime_minutes, times, "array<string>") == want


@pytest.mark.parametrize("raw,want", [(" 2.39\u00a0: 1\n", "2.39:1"), ("\t", None)])
def test_aspect_ratio(spark, raw, want):
    assert one(spark, fields.aspect_ratio_value, raw) == want


@pytest.mark.parametrize("url,want", [
    ("https://films.example.com/search/title/?genres=comedy&start=1", "Comedy"),
    ("https://films.example.com/search/title/?genres=sci-fi&after=X%3D%3D", "Sci-Fi"),
    ("https://films.example.com/search/title/?genres=film-NOIR", "Film-NOIR"),
    ("https://films.example.com/search/title/?genres=reality%20tv", "Reality Tv"),
    ("https://films.example.com/search/title/?genres=reality+tv", "Reality Tv"),
    ("https://films.example.com/search/title/?start=1", None),
])
def test_genre_label(spark, url, want):
    assert one(spark, urls.genre_label, url) == want


@pytest.mark.parametrize("host,want", [
    ("films.example.com", True), ("m.films.example.com", True), ("badfilms.example.com", False),
    ("films.example.org", False), (None, False),
])
def test_allowed_hosts(spark, host, want):
    assert one(spark, urls.is_allowed_host, host) == want


def test_seed_urls_from_odd_ranges_and_repeated_cursors(spark):
    from cinecrawl.operators import listings

    # Made-up ranges: an empty one (last before first), a single page, and a two-page range.
    ranges = spark.createDataFrame([("war", 2, 1), ("drama", 0, 0), ("sci-fi", 3, 4)],
                                   "genre string, first_page int, last_page int")
    got = sorted((r.genre, r.page_index, r.start, r.url) for r in listings.offset_seed_urls(ranges).collect())
    base = "https://films.example.com/search/title/?genres="
    assert got == [
        ("drama", 0, 1, base + "drama&start=1"),
        ("sci-fi", 3, 151, base + "sci-fi&start=151"),
        ("sci-fi", 4, 201, base + "sci-fi&start=201"),
    ]
    # Made-up cursors, one of them repeated.
    cursors = spark.createDataFrame([("comedy", "QUJD"), ("comedy", "QUJD"), ("comedy", "REVG")],
                                    "genre string, cursor string")
    got = sorted(r.url for r in listings.cursor_seed_urls(cursors).collect())
    assert got == [base + "comedy&after=QUJD%3D%3D", base + "comedy&after=REVG%3D%3D"]
