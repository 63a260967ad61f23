"""Reading title pages whose markup is not known, by learning from titles that are.

Every short text and link of a page is kept with the place where it stands. On pages of
stored titles, each place is scored by how often it shows the stored value of a field;
the places that do so reliably are then read on all pages. Pages with different layouts
have different places, so several layouts can be in use at once.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecrawl.functions import batches, html_places
from cinecrawl.functions.fields import (
    aspect_ratio_value, clean_name, gross_value, runtime_minutes, score_value, year_value,
)
from cinecrawl.functions.urls import person_id_of_href
from cinecrawl.operators.catalog import read_stored_catalog
from cinecrawl.operators.pages import usable_fetches
from cinecrawl.schemas import CATALOG, TITLE_COLUMNS
from cinecrawl.session import short_scan_tasks, small_arrow_batches, write_and_read
from cinecrawl.site import DEFAULT_SITE, Site

cloudpickle.register_pickle_by_value(html_places)
cloudpickle.register_pickle_by_value(batches)

TEXT_FIELDS = {
    "name": clean_name, "score": score_value, "release_year": year_value, "gross": gross_value,
    "runtime": lambda text: runtime_minutes(F.array(text)), "aspect_ratio": aspect_ratio_value,
}
LINK_FIELDS = ("director_id", "actor_1_id", "actor_2_id", "actor_3_id")
LEAST_MATCHES = 10
LEAST_SHARE = 0.5


def title_places(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """``(movie_id, places)``: place to value, for the chosen fetch of every title page."""
    usable = usable_fetches(pages, site).where(F.col("kind") == "title").select("page_key", "page_id", "fetched_at", "html")
    parsed = usable.mapInArrow(
        html_places.place_batches, "page_key string, page_id long, fetched_at timestamp, places map<string,string>"
    )
    return parsed.groupBy(F.col("page_key").alias("movie_id")).agg(
        F.min_by("places", F.struct("fetched_at", "page_id")).alias("places")
    )


def _readings(place: Column, value: Column) -> Column:
    """What a value would be as each field it could stand for."""
    texts = [F.struct(F.lit(f).alias("field"), read(value).cast("string").alias("value")) for f, read in TEXT_FIELDS.items()]
    links = [F.struct(F.lit(f).alias("field"), person_id_of_href(value).alias("value")) for f in LINK_FIELDS]
    return F.when(place.startswith("@"), F.array(*links)).otherwise(F.array(*texts))


def field_places(places: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """``field, place, shown, matches``: how often a place shows the stored value of a field.

    Counts pages of stored titles where both the place and the store have a value.
    """
    stored = read_stored_catalog(stored_movies)
    known = F.map_from_arrays(
        F.array(*map(F.lit, [*TEXT_FIELDS, *LINK_FIELDS])),
        F.array(*[F.trim(F.col(f).cast("string")) for f in [*TEXT_FIELDS, *LINK_FIELDS]]),
    )
    slots = places.join(stored.select("movie_id", known.alias("known")), "movie_id").select(
        "known", F.explode("places").alias("place", "value")
    )
    read = slots.select("known", "place", F.explode(_readings(F.col("place"), F.col("value"))).alias("r"))
    stated = F.col("known")[F.col("r.field")]
    return read.where(F.col("r.value").isNotNull() & stated.isNotNull()).groupBy("r.field", "place").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if(F.trim("r.value") == stated).alias("matches")
    )


def reliable_places(scored: DataFrame) -> DataFrame:
    """``field, place, rank``: where to read each field, best place first."""
    share = F.col("matches") / F.col("shown")
    # Two more pages without a match, so that a place seen a few times does not come first.
    best = Window.partitionBy("field").orderBy(F.desc(F.col("matches") / (F.col("shown") + 2)), "place")
    return scored.where((F.col("matches") >= LEAST_MATCHES) & (share >= LEAST_SHARE)).select(
        "field", "place", F.row_number().over(best).alias("rank")
    )


def _read_fields(places: DataFrame, reliable: DataFrame) -> DataFrame:
    """Per title, the best reliable place of each field that its page has, and what stands there."""
    seen = places.select("movie_id", F.explode("places").alias("place", "value")).join(reliable, "place")
    return seen.groupBy("movie_id").agg(*[
        F.min_by(F.struct("place", "value"), F.when(F.col("field") == f, F.col("rank"))).alias(f)
        for f in [*TEXT_FIELDS, *LINK_FIELDS]
    ])


def recovered_titles(places: DataFrame, reliable: DataFrame) -> DataFrame:
    """One typed record per title, read from the reliable places only; what a page lacks is NULL."""
    types = {f.name: f.dataType for f in CATALOG.fields}
    read = {**TEXT_FIELDS, **dict.fromkeys(LINK_FIELDS, person_id_of_href)}
    fields = [read[f](F.col(f"{f}.value")).cast(types[f]).alias(f) for f in TITLE_COLUMNS if f != "movie_id"]
    return places.select("movie_id").join(_read_fields(places, reliable), "movie_id", "left").select("movie_id", *fields)


def layout_report(places: DataFrame, reliable: DataFrame, stored_movies: DataFrame) -> DataFrame:
    """``layout, field, place, pages, known, matches``: where each field stands in each layout.

    A layout is named by the place of the title's name. ``known`` counts pages whose title has
    a stored value of the field, ``matches`` those that show just that value.
    """
    found = _read_fields(places, reliable).join(
        read_stored_catalog(stored_movies).select("movie_id", F.struct(*TEXT_FIELDS, *LINK_FIELDS).alias("stored")),
        "movie_id", "left",
    )
    read = {**TEXT_FIELDS, **dict.fromkeys(LINK_FIELDS, person_id_of_href)}
    rows = F.array(*[
        F.struct(
            F.lit(f).alias("field"), F.col(f"{f}.place").alias("place"), F.col(f"stored.{f}").isNotNull().alias("known"),
            F.coalesce(
                F.trim(read[f](F.col(f"{f}.value")).cast("string")) == F.trim(F.col(f"stored.{f}").cast("string")), F.lit(False)
            ).alias("match"),
        ) for f in read
    ])
    return found.select(F.col("name.place").alias("layout"), F.explode(rows).alias("r")).where("r.place IS NOT NULL").groupBy(
        "layout", "r.field", "r.place"
    ).agg(F.count(F.lit(1)).alias("pages"), F.count_if("r.known").alias("known"), F.count_if("r.match").alias("matches"))


def recover_titles(pages: DataFrame, stored_movies: DataFrame, site: Site = DEFAULT_SITE) -> tuple[DataFrame, DataFrame]:
    """The typed record of every title page, and the report on the layouts it was read from."""
    with short_scan_tasks(pages.sparkSession), small_arrow_batches(pages.sparkSession):
        places = write_and_read(title_places(pages, site), "title_places")
    reliable = write_and_read(reliable_places(field_places(places, stored_movies)), "reliable_places")
    return recovered_titles(places, reliable), layout_report(places, reliable, stored_movies)
