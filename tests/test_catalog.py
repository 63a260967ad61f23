"""Catalog merges: replays change nothing, split loads equal one load, layouts round-trip."""

from __future__ import annotations

from decimal import Decimal

from cinecrawl.operators import catalog as cat
from cinecrawl.schemas import MOVIE_COLUMNS, STORED_MOVIE_COLUMNS
from tests.compare import _norm

CATALOG_SCHEMA = (
    "movie_id string, url string, name string, genres array<string>, score decimal(3,1), release_year int, "
    "gross string, runtime int, aspect_ratio string, director_id string, actor_1_id string, actor_2_id string, "
    "actor_3_id string"
)
STORED_SCHEMA = (
    "id string, url string, name string, score double, aspect_ratio string, release_date string, runtime int, "
    "director_id string, actor_1_id string, actor_2_id string, actor_3_id string, gross string"
)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def _catalog(spark, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


# Made-up catalog rows: one with every field missing, one stored already under an older value.
CATALOG_ROWS = [
    ("tt0000001", "https://films.example.com/title/tt0000001/", "One", ["Comedy"], Decimal("7.1"), 2004,
     "$1,000", 95, "2.35:1", "nm0000001", "nm0000002", None, "nm0000003"),
    ("tt0000002", "https://films.example.com/title/tt0000002/", None, ["Drama", "War"], None, 2010,
     None, None, None, None, None, None, None),
    ("tt0000003", "https://films.example.com/title/tt0000003/", "Three ", ["Thriller"], Decimal("5.0"), 2019,
     None, 120, None, "nm0000004", None, None, None),
]
STORED_ROWS = [
    ("tt0000003", "https://films.example.com/title/tt0000003", "Three", 4.5, "-1", "2019", 118,
     "nm0000004", None, None, None, "-1"),
    ("tt0000009", "https://films.example.com/title/tt0000009/", "Error", -1.0, "-1", "2001", -1,
     None, None, None, None, "-1"),
]


def test_layout_round_trip(spark):
    catalog = _catalog(spark, CATALOG_ROWS)
    back = cat.read_stored_catalog(cat.to_store_layout(catalog))
    cols = [c for c in MOVIE_COLUMNS if c != "genres"]
    assert rows_of(back.select(*cols)) == rows_of(catalog.select(*cols))


def test_store_layout_sentinels(spark):
    stored = {r.id: r for r in cat.to_store_layout(_catalog(spark, CATALOG_ROWS)).collect()}
    empty = stored["tt0000002"]
    assert (empty.name, empty.score, empty.gross, empty.runtime, empty.aspect_ratio) == ("Error", -1.0, "-1", -1, "-1")


def test_placeholder_ids_only_on_request(spark):
    catalog = _catalog(spark, CATALOG_ROWS)
    plain = {r.id: r for r in cat.to_store_layout(catalog).collect()}
    assert plain["tt0000001"].actor_2_id is None
    filled = {r.id: r for r in cat.to_store_layout(catalog, placeholder_ids=True).collect()}
    again = {r.id: r for r in cat.to_store_layout(catalog, placeholder_ids=True).collect()}
    one = filled["tt0000001"]
    assert one.actor_1_id == "nm0000002" and one.actor_3_id == "nm0000003"
    assert len(one.actor_2_id) == 34 and one.actor_2_id.startswith("er")
    assert filled == again
    empty = filled["tt0000002"]
    ids = [empty.director_id, empty.actor_1_id, empty.actor_2_id, empty.actor_3_id]
    assert len(set(ids)) == 4 and all(i.startswith("er") for i in ids)


def test_insert_new_keeps_stored_rows(spark):
    stored = spark.createDataFrame(STORED_ROWS, STORED_SCHEMA)
    new = cat.insert_new_movies(_catalog(spark, CATALOG_ROWS), stored)
    assert sorted(r.movie_id for r in new.collect()) == ["tt0000001", "tt0000002"]


def test_upsert_replay_and_split_loads(spark):
    stored = spark.createDataFrame(STORED_ROWS, STORED_SCHEMA)
    full = _catalog(spark, CATALOG_ROWS)
    once = cat.catalog_upsert(stored, full)
    twice = cat.catalog_upsert(once, full)
    assert rows_of(twice) == rows_of(once)

    # The same title listed under another genre in a second load extends its genres.
    second_load = CATALOG_ROWS[1:2] + [CATALOG_ROWS[0][:3] + (["Romance"],) + CATALOG_ROWS[0][4:]]
    first_half = cat.catalog_upsert(stored, _catalog(spark, CATALOG_ROWS[:1] + CATALOG_ROWS[2:]))
    split = cat.catalog_upsert(first_half, _catalog(spark, second_load))
    both_genres = [CATALOG_ROWS[0][:3] + (["Comedy", "Romance"],) + CATALOG_ROWS[0][4:]] + CATALOG_ROWS[1:]
    merged = cat.catalog_upsert(stored, _catalog(spark, both_genres))
    assert rows_of(split) == rows_of(merged)

    table = {r.id: r for r in merged.collect()}
    assert table["tt0000001"].genres == ["Comedy", "Romance"]
    assert table["tt0000003"].score == 4.5  # the stored row wins
    assert table["tt0000009"].genres == []
    assert list(merged.columns) == list(STORED_MOVIE_COLUMNS) + ["genres"]


def test_orphan_credits_empty_after_stubs(spark):
    stored = spark.createDataFrame(STORED_ROWS, STORED_SCHEMA)
    actors = spark.createDataFrame([], "id string")
    directors = spark.createDataFrame([("nm0000004",)], "id string")
    assert cat.orphan_credits(stored, actors, directors).count() == 0
    assert [r.person_id for r in cat.orphan_credits(stored, actors, directors.limit(0)).collect()] == ["nm0000004"]


def test_catalog_diff_statuses(spark):
    stored = cat.read_stored_catalog(spark.createDataFrame(STORED_ROWS, STORED_SCHEMA))
    got = {r.movie_id: (r.status, r.changed_fields) for r in cat.catalog_diff(_catalog(spark, CATALOG_ROWS), stored).collect()}
    assert got["tt0000001"] == ("new", [])
    assert got["tt0000009"] == ("stored_only", [])
    assert got["tt0000003"] == ("changed", ["name", "runtime", "score"])


def test_lookup_people_keeps_every_key(spark):
    from cinecrawl.operators import people

    stored = spark.createDataFrame(
        [("actor", "nm0000001", "A", 7.0, "7.0", 1), ("director", "nm0000001", "D", None, None, None)],
        "role string, id string, actor_name string, actor_score double, actor_total_score string, movie_num int",
    )
    keys = spark.createDataFrame([("actor", "nm0000001"), ("actor", "nm0000002")], "role string, person_id string")
    got = {r.person_id: (r.stored_name, r.stored_avg, r.stored_num) for r in people.lookup_people(keys, stored).collect()}
    assert got == {"nm0000001": ("A", 7.0, 1), "nm0000002": (None, None, None)}


def test_no_orphan_credits_after_a_load(spark, mid_dir):
    from pyspark.sql import functions as F

    from cinecrawl.operators import people, titles
    from cinecrawl.plans.inputs import CrawlInputs

    crawl = CrawlInputs(spark, mid_dir, kinds=("title", "listing"))
    new_movies = cat.insert_new_movies(crawl.catalog, crawl.stored_movies)
    stubs = people.person_stubs(titles.movie_credits(new_movies), crawl.stored_people)
    loaded = crawl.stored_people.select("role", "id").unionByName(
        stubs.select("role", F.col("person_id").alias("id"))
    )
    actors = loaded.where("role = 'actor'").select("id")
    directors = loaded.where("role = 'director'").select("id")
    assert cat.orphan_credits(cat.to_store_layout(new_movies), actors, directors).count() == 0


def test_catalog_export_json_round_trips(spark, mid_dir):
    from cinecrawl.plans import jobs
    from cinecrawl.plans.inputs import CrawlInputs

    exported = jobs.catalog_export_json(spark, mid_dir)
    catalog = CrawlInputs(spark, mid_dir, kinds=("title", "listing")).catalog
    assert rows_of(cat.read_stored_catalog(exported).drop("genres")) == rows_of(catalog.drop("genres"))


def test_catalog_upsert_job_twice_gives_the_same_table(spark, mid_dir):
    import os

    from cinecrawl.plans import jobs

    first = jobs.catalog_upsert(spark, mid_dir)
    folder = os.path.dirname(os.path.dirname(first.inputFiles()[0]))
    again = jobs.catalog_upsert(spark, mid_dir, previous=folder)
    assert rows_of(again) == rows_of(first)
    stubs = spark.read.parquet(os.path.join(folder, "people"))
    assert stubs.count() > 0
