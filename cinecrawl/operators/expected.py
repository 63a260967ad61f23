"""What rating to expect of each movie, from everything but its own rating.

A linear model with a small ridge penalty weighs a movie's year, runtime and gross, and
how well the other movies of its genres, its director and its actors are rated. Movies
are dealt into folds by their id. Each fold has its own model, learned from the other
folds only, so no rating has a part in the estimate that stands beside it. What a
training movie's genres and people are worth is taken from folds other than its own, for
the same reason.

Spark computes the models' sums of products; a model then is one small system of
equations. Features are whole thousandths, so the sums are exact and do not depend on the
order of the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.operators.titles import movie_credits
from cinecrawl.session import write_and_read

FOLDS = 5
UNIT = 1000
PENALTY = 1.0
# Titles' worth of average ratings that each genre's and person's own ratings are mixed with.
PRIOR_TITLES = {"genre": 10, "director": 3, "actor": 3}
FEATURES = ("base", "year", "runtime", "has_runtime", "gross", "has_gross", *PRIOR_TITLES)


def _known(name: str, value: Column) -> list[Column]:
    return [F.coalesce(value, F.lit(0.0)).alias(name), value.isNotNull().cast("double").alias(f"has_{name}")]


def _movies(catalog: DataFrame) -> DataFrame:
    """Fold, score and the features that each movie has by itself."""
    dollars = F.regexp_replace("gross", "[^0-9]", "").try_cast("double")
    return catalog.select(
        "movie_id", "genres", "director_id", "actor_1_id", "actor_2_id", "actor_3_id",
        F.pmod(F.xxhash64("movie_id"), F.lit(FOLDS)).cast("int").alias("fold"), F.col("score").cast("double").alias("score"),
        F.lit(1.0).alias("base"), ((F.col("release_year") - 2000) / 10).alias("year"),
        *_known("runtime", F.least(F.col("runtime") / 100, F.lit(5.0))),
        *_known("gross", F.log10(F.greatest(dollars, F.lit(1.0))) / 10),
    )


def _members(movies: DataFrame) -> DataFrame:
    """One row per movie and genre, director or actor it has."""
    carry = ("fold", "score")
    people = movie_credits(movies, carry).select("movie_id", F.col("role").alias("kind"), F.col("person_id").alias("key"), *carry)
    genres = movies.select("movie_id", F.lit("genre").alias("kind"), F.explode("genres").alias("key"), *carry)
    return people.unionByName(genres).where(F.col("key").isNotNull()).dropDuplicates(["movie_id", "kind", "key"])


def _by_fold(value: Column) -> Column:
    return F.array(*[F.coalesce(F.sum(F.when(F.col("fold") == k, value)), F.lit(0.0)) for k in range(FOLDS)])


def _worth(members: DataFrame, means: list[list[float]]) -> DataFrame:
    """``(movie_id, model, genre, director, actor)``: how far the ratings of each kind lie above the mean.

    ``means[k][f]`` is the mean rating outside folds k and f. Ratings from the model's own
    fold and from the movie's are left out.
    """
    groups = write_and_read(
        members.where(F.col("score").isNotNull()).groupBy("kind", "key").agg(
            _by_fold(F.lit(1.0)).alias("titles"), _by_fold(F.col("score").cast("decimal(3,1)")).alias("total")
        ), "rated-groups",
    )
    prior = F.element_at(F.create_map(*[F.lit(v) for pair in PRIOR_TITLES.items() for v in pair]), F.col("kind"))
    usual = F.array(*[F.array(*map(F.lit, row)) for row in means])

    def outside(values: str, model: int) -> Column:
        return sum(F.when(F.col("fold") != k, F.col(values)[k]).otherwise(0.0) for k in range(FOLDS) if k != model)

    worth = F.array(*[
        (outside("total", k) - usual[k][F.col("fold")] * outside("titles", k)) / (outside("titles", k) + prior)
        for k in range(FOLDS)
    ])
    each = members.drop("score").join(groups, ["kind", "key"]).select("movie_id", "kind", worth.alias("worth"))
    # Averages of whole thousandths: their order does not matter either.
    return each.select("movie_id", "kind", F.posexplode("worth").alias("model", "worth")).groupBy("movie_id", "model").agg(
        *[F.avg(F.when(F.col("kind") == kind, F.round(F.col("worth") * UNIT))).alias(kind) for kind in PRIOR_TITLES]
    )


def _solve(sums) -> list[float]:
    """Weights of the features from their sums of products, the base without penalty."""
    size = len(FEATURES)
    products = np.array([[float(sums[f"{min(a, b)}_{max(a, b)}"]) for b in range(size)] for a in range(size)])
    scores = np.array([float(sums[f"{a}_score"]) for a in range(size)])
    penalty = np.diag([1e-6] + [PENALTY] * (size - 1)) * UNIT**2
    return np.linalg.solve(products + penalty, scores * UNIT / 10).tolist()


def expected_ratings(catalog: DataFrame) -> DataFrame:
    """``movie_id, score, expected`` for every catalog movie, unrated ones included.

    ``expected`` lies within the ratings it was learned from; it is NULL only if no movie
    of another fold is rated.
    """
    movies = write_and_read(_movies(catalog), "rated-movies")
    rated = movies.where(F.col("score").isNotNull())
    folds = {r["fold"]: r for r in rated.groupBy("fold").agg(
        F.count(F.lit(1)).alias("titles"), F.sum(F.col("score").cast("decimal(3,1)")).cast("double").alias("total"),
        F.min("score").alias("least"), F.max("score").alias("most"),
    ).collect()}

    def mean_outside(*left_out: int) -> float:
        others = [row for fold, row in sorted(folds.items()) if fold not in left_out]
        return sum(r["total"] for r in others) / max(sum(r["titles"] for r in others), 1)

    means = [[mean_outside(k, f) for f in range(FOLDS)] for k in range(FOLDS)]
    models = movies.withColumn("model", F.explode(F.array(*map(F.lit, range(FOLDS)))))
    own = [F.round(F.col(c) * UNIT).alias(c) for c in FEATURES if c not in PRIOR_TITLES]
    found = [F.round(F.coalesce(F.col(c), F.lit(0.0))).alias(c) for c in PRIOR_TITLES]
    rows = write_and_read(
        models.join(_worth(_members(movies), means), ["movie_id", "model"], "left").select(
            "movie_id", "model", "fold", "score", *own, *found
        ), "rating-features",
    )

    whole = [F.col(c).cast("long") for c in FEATURES]
    products = [F.sum(a * b).alias(f"{i}_{j}") for i, a in enumerate(whole) for j, b in enumerate(whole) if i <= j]
    tenths = F.round(F.col("score") * 10).cast("long")
    training = rows.where(F.col("score").isNotNull() & (F.col("model") != F.col("fold"))).groupBy("model").agg(
        *products, *[F.sum(a * tenths).alias(f"{i}_score") for i, a in enumerate(whole)]
    ).collect()

    expected = F.lit(None).cast("double")
    for sums in training:
        others = [row for fold, row in folds.items() if fold != sums["model"]]
        value = sum(F.col(c) * F.lit(w) for c, w in zip(FEATURES, _solve(sums))) / UNIT
        value = F.greatest(F.least(value, F.lit(max(r["most"] for r in others))), F.lit(min(r["least"] for r in others)))
        expected = F.when(F.col("model") == sums["model"], value).otherwise(expected)
    return rows.where(F.col("model") == F.col("fold")).select(
        "movie_id", F.col("score").cast("decimal(3,1)").alias("score"), expected.alias("expected")
    )
