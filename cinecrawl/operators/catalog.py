"""Catalog jobs: build the movie catalog, convert to and from the store's layout, merge, compare.

The store's layout uses sentinels for missing values ('Error', -1, '-1');
the catalog layout uses NULL. Both directions are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.fields import FOUR_DIGIT_YEAR
from cinecrawl.operators.listings import movie_genres
from cinecrawl.operators.people import pending_filter
from cinecrawl.operators.scores import history_text
from cinecrawl.operators.titles import movie_credits, movies_in_years
from cinecrawl.schemas import MOVIE_COLUMNS, SCORE, STORED_MOVIE_COLUMNS

CATALOG_FIRST_YEAR = 2000
CATALOG_LAST_YEAR = 2019
COMPARED_FIELDS = (
    "name", "score", "release_year", "runtime", "gross", "aspect_ratio",
    "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
)


def movie_catalog(titles: DataFrame, links: DataFrame, first: int = CATALOG_FIRST_YEAR,
                  last: int = CATALOG_LAST_YEAR) -> DataFrame:
    """Titles linked from a listing and released between ``first`` and ``last``, with their genres."""
    genres = movie_genres(links).select("movie_id", "genres")
    return movies_in_years(titles, first, last).join(genres, "movie_id", "inner").select(*MOVIE_COLUMNS)


def read_stored_catalog(stored: DataFrame) -> DataFrame:
    """Stored movie rows in the catalog layout: sentinels become NULL, text is kept as is."""
    return stored.select(
        F.col("id").alias("movie_id"),
        "url",
        F.nullif(F.col("name"), F.lit("Error")).alias("name"),
        F.when(F.col("score") != -1, F.col("score").cast(SCORE)).alias("score"),
        F.when(F.col("release_date").rlike(FOUR_DIGIT_YEAR), F.col("release_date").cast("int")).alias("release_year"),
        F.nullif(F.col("gross"), F.lit("-1")).alias("gross"),
        F.when(F.col("runtime") != -1, F.col("runtime")).alias("runtime"),
        F.nullif(F.col("aspect_ratio"), F.lit("-1")).alias("aspect_ratio"),
        "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
    )


PERSON_SLOTS = (("director_id", "director", 1), ("actor_1_id", "actor", 1),
                ("actor_2_id", "actor", 2), ("actor_3_id", "actor", 3))


def placeholder_id(movie_id: F.Column, role: str, slot: int) -> F.Column:
    """A stand-in person id for an empty credit slot: 'er' and a hash in hex digits.

    Derived from the movie, role and slot, so rewriting the same catalog gives
    the same ids; a store whose person columns must not be NULL can take them.
    """
    key = F.concat_ws(":", movie_id, F.lit(role), F.lit(str(slot)))
    return F.concat(F.lit("er"), F.md5(key))


def to_store_layout(catalog: DataFrame, placeholder_ids: bool = False, carry=()) -> DataFrame:
    """Catalog rows in the store's layout, with its sentinels for missing values.

    Missing person ids stay NULL unless ``placeholder_ids`` is set, which fills
    them with :func:`placeholder_id`. ``carry`` names further columns to keep as they are.
    """
    people = [
        (F.coalesce(F.col(c), placeholder_id(F.col("movie_id"), role, slot)) if placeholder_ids else F.col(c)).alias(c)
        for c, role, slot in PERSON_SLOTS
    ]
    return catalog.select(
        F.col("movie_id").alias("id"),
        "url",
        F.coalesce("name", F.lit("Error")).alias("name"),
        F.coalesce(F.col("score").cast("double"), F.lit(-1.0)).alias("score"),
        F.coalesce("aspect_ratio", F.lit("-1")).alias("aspect_ratio"),
        F.col("release_year").cast("string").alias("release_date"),
        F.coalesce("runtime", F.lit(-1)).alias("runtime"),
        *people,
        F.coalesce("gross", F.lit("-1")).alias("gross"),
        *carry,
    )


def insert_new_movies(catalog: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalog movies whose id is not stored yet; a stored row always wins."""
    return catalog.join(stored.select(F.col("id").alias("movie_id")), "movie_id", "left_anti")


def insert_new(existing: DataFrame, incoming: DataFrame, key) -> DataFrame:
    """Primary-key insert: incoming rows whose key is absent are added; stored rows win."""
    keys = [key] if isinstance(key, str) else list(key)
    return existing.unionByName(incoming.join(existing.select(*keys), keys, "left_anti"))


def catalog_upsert(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """The stored movie table with new catalog titles added and genres extended.

    ``stored`` may already carry a ``genres`` column from an earlier merge; the
    result is the same when the merge is applied again.
    """
    no_genres = F.array().cast("array<string>")
    earlier = F.coalesce("genres", no_genres) if "genres" in stored.columns else no_genres
    listed = catalog.select(F.col("movie_id").alias("id"), F.col("genres").alias("crawl_genres"))
    kept = stored.withColumn("earlier_genres", earlier).join(listed, "id", "left").select(
        *STORED_MOVIE_COLUMNS, F.concat("earlier_genres", F.coalesce("crawl_genres", no_genres)).alias("genres")
    )
    new_rows = to_store_layout(insert_new_movies(catalog, stored), carry=["genres"])
    genres = F.sort_array(F.array_distinct(F.coalesce("genres", no_genres)))
    return kept.unionByName(new_rows).select(*STORED_MOVIE_COLUMNS, genres.alias("genres"))


def orphan_credits(stored_movies: DataFrame, actors: DataFrame, directors: DataFrame) -> DataFrame:
    """Stored movie credits whose person id has no row in that role's stored table."""
    credits = movie_credits(stored_movies.withColumnRenamed("id", "movie_id"))
    people = actors.select(F.lit("actor").alias("role"), F.col("id").alias("person_id")).unionByName(
        directors.select(F.lit("director").alias("role"), F.col("id").alias("person_id"))
    )
    return credits.join(people, ["role", "person_id"], "left_anti").select("movie_id", "role", "slot", "person_id")


def catalog_diff(catalog: DataFrame, stored_catalog: DataFrame) -> DataFrame:
    """Per title: 'new', 'stored_only', 'same' or 'changed' with the sorted names of changed fields."""
    left = catalog.select("movie_id", *[F.col(c).alias(f"l_{c}") for c in COMPARED_FIELDS], F.lit(True).alias("in_crawl"))
    right = stored_catalog.select("movie_id", *[F.col(c).alias(f"r_{c}") for c in COMPARED_FIELDS], F.lit(True).alias("in_store"))
    joined = left.join(right, "movie_id", "full_outer")
    changed = F.filter(
        F.array(*[
            F.when(~F.col(f"l_{c}").eqNullSafe(F.col(f"r_{c}")), F.lit(c)) for c in sorted(COMPARED_FIELDS)
        ]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("in_store").isNull(), F.lit("new"))
        .when(F.col("in_crawl").isNull(), F.lit("stored_only"))
        .when(F.size(changed) == 0, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "movie_id", status.alias("status"),
        F.when(status == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def movie_features(catalog: DataFrame, people: DataFrame) -> DataFrame:
    """Each catalog movie with name, count and mean of its director and three billed actors.

    ``people``: ``(role, person_id, name, movie_num, avg_score)``. Every movie becomes
    one row per credit and one for its own columns, which no person matches; after one
    join to people they are folded back, so the catalog is computed once.
    """
    own = ("name", "genres", "score", "release_year", "runtime")
    slots = F.array(*[
        F.struct(F.lit(c.removesuffix("_id")).alias("slot"), F.lit(role).alias("role"), F.col(c).alias("person_id"))
        for c, role, _ in (*PERSON_SLOTS, ("movie_id", "movie", 1))
    ])
    credits = catalog.select("movie_id", F.struct(*own).alias("movie"), F.explode(slots).alias("c")).select(
        "movie_id", F.when(F.col("c.role") == "movie", F.col("movie")).alias("movie"), "c.*"
    ).where(F.col("person_id").isNotNull())
    details = people.select("role", "person_id", F.struct("name", "movie_num", "avg_score").alias("person"))
    by_slot = credits.join(details, ["role", "person_id"], "left").groupBy("movie_id").agg(
        F.first("movie", ignorenulls=True).alias("movie"),
        *[F.max(F.when(F.col("slot") == s, F.col("person"))).alias(s) for s in ("director", "actor_1", "actor_2", "actor_3")],
    )
    return by_slot.select(
        "movie_id", *[f"movie.{c}" for c in own],
        *[
            column
            for s in ("director", "actor_1", "actor_2", "actor_3")
            for column in (
                F.col(f"{s}.name").alias(f"{s}_name"), F.col(f"{s}.movie_num").cast("bigint").alias(f"{s}_movie_num"),
                F.col(f"{s}.avg_score").alias(f"{s}_avg"),
            )
        ],
    )


def refresh_people(stored: DataFrame, role: str, titles: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score pending stored people of one role from their page's titles; other rows unchanged.

    ``stored``: one stored person table. ``titles``: ``(person_id, pos, movie_id, score)``
    with each title once. A pending person with at least one rated title gets
    the page name, the count, the mean and the rating list in page order.
    """
    pending = stored.where(pending_filter(F.lit(role))).select(F.col("id").alias("person_id"))
    mine = titles.join(pending, "person_id", "left_semi").where(F.col("score").isNotNull())
    stats = mine.groupBy("person_id").agg(
        F.count("score").alias("new_num"), F.sum("score").alias("new_sum")
    )
    history = history_text(mine.withColumn("role", F.lit(role)), group=("role", "person_id")).drop("role")
    updates = stats.join(history, "person_id").join(profiles, "person_id", "inner").select(
        F.col("person_id").alias("id"), F.coalesce("name", F.lit("")).alias("new_name"),
        (F.col("new_sum").cast("double") / F.col("new_num")).alias("new_avg"),
        F.col("history").alias("new_history"), F.col("new_num").cast("int").alias("new_num"),
    )
    joined = stored.join(updates, "id", "left")
    hit = F.col("new_num").isNotNull()
    return joined.select(
        "id",
        F.when(hit, F.col("new_name")).otherwise(F.col("actor_name")).alias("actor_name"),
        F.when(hit, F.col("new_avg")).otherwise(F.col("actor_score")).alias("actor_score"),
        F.when(hit, F.col("new_history")).otherwise(F.col("actor_total_score")).alias("actor_total_score"),
        F.when(hit, F.col("new_num")).otherwise(F.col("movie_num")).alias("movie_num"),
    )
