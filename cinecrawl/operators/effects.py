"""How much each director and actor raises or lowers the ratings of their titles.

A rating is explained as a base plus the effects of everyone credited, with a penalty on
large effects. All effects together solve one large sparse system of equations. It is
solved by conjugate gradients: each round is one join of the people with the counts of
titles they share, and the driver only sees sums.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.session import write_and_read

PENALTY = 3.0
# Greatest error of an effect, in rating points.
PRECISION = 1e-5


def _credited() -> Column:
    """Everyone credited on a title, once per role."""
    slots = [("director", "director_id"), *[("actor", f"actor_{k}_id") for k in (1, 2, 3)]]
    people = F.array(*[F.struct(F.lit(role).alias("role"), F.col(c).alias("person_id")) for role, c in slots])
    return F.array_distinct(F.filter(people, lambda p: p["person_id"].isNotNull()))


def person_effects(titles: DataFrame, penalty: float = PENALTY, precision: float = PRECISION) -> DataFrame:
    """``role, person_id, titles, avg_score, adjusted_score`` for everyone with a rated title.

    ``adjusted_score`` is the base plus the person's effect: the rating to expect of a
    title that owes nothing to anyone else. Few titles draw it towards the base.
    ``titles``: typed title records; those without a score are left out, those without
    credits count for the base.
    """
    rated = write_and_read(
        titles.where(F.col("score").isNotNull()).select(F.col("score").cast("decimal(3,1)"), _credited().alias("people")),
        "rated-credits",
    )
    number, total = rated.agg(F.count(F.lit(1)), F.sum("score").cast("double")).first()
    mean = total / number if number else 0.0
    people = rated.select(F.explode("people").alias("person"), "score").groupBy("person").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("score").cast("double").alias("total")
    )
    # A title has at most four people, so this is at most sixteen rows per title before they are counted.
    shared = write_and_read(
        rated.select(F.explode("people").alias("person"), "people").select("person", F.explode("people").alias("other"))
        .groupBy("person", "other").agg(F.count(F.lit(1)).alias("together")), "shared-titles",
    )
    # The base is the mean rating less the mean of the effects, so only the effects are unknown.
    scale = F.col("titles") * (1 - F.col("titles") / max(number, 1)) + penalty
    start = people.select(
        "person", "titles", "total", F.lit(0.0).alias("effect"), (F.col("total") - F.col("titles") * mean).alias("left")
    )
    state = write_and_read(start.withColumn("step", F.col("left") / scale), "effects")

    def sums(frame: DataFrame, **values: Column) -> dict[str, float]:
        row = frame.agg(*[F.coalesce(F.sum(v), F.lit(0.0)).alias(k) for k, v in values.items()]).first()
        return row.asDict()

    weighed = {"error": F.col("left") ** 2, "slope": F.col("left") ** 2 / scale, "spread": F.col("titles") * F.col("left") / scale}
    now = sums(state, **weighed)
    spread = now["spread"]
    # No effect is further from the solution than the length of what is left, over the penalty.
    while sqrt(now["error"]) > penalty * precision:
        # Merge joins: a broadcast would send everyone's step through the driver in each round.
        others = state.select(F.col("person").alias("other"), F.col("step").alias("other_step")).hint("merge")
        pulled = shared.join(others, "other").groupBy("person").agg(F.sum(F.col("together") * F.col("other_step")).alias("pulled"))
        pull = F.col("pulled") + penalty * F.col("step") - F.col("titles") * (spread / number)
        state = write_and_read(state.join(pulled.hint("merge"), "person").withColumn("pull", pull).drop("pulled"), "effects")
        length = now["slope"] / sums(state, along=F.col("step") * F.col("pull"))["along"]
        state = state.withColumn("effect", F.col("effect") + length * F.col("step")).withColumn(
            "left", F.col("left") - length * F.col("pull")
        ).drop("pull")
        before, now = now, sums(state, **weighed)
        turn = now["slope"] / before["slope"]
        spread = now["spread"] + turn * spread
        state = state.withColumn("step", F.col("left") / scale + turn * F.col("step"))

    base = mean - sums(state, effects=F.col("titles") * F.col("effect"))["effects"] / max(number, 1)
    return state.select(
        "person.role", "person.person_id", "titles", (F.col("total") / F.col("titles")).alias("avg_score"),
        (base + F.col("effect")).alias("adjusted_score"),
    )
