"""How often each title's record changes, and how likely the latest fetch is out of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinecrawl.operators.history import VALUES
from cinecrawl.operators.reports import utc_day
from cinecrawl.session import write_and_read

MICROS_PER_DAY = 86_400_000_000
HALVINGS = 60


def _days_between(earlier: Column, later: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def _daily_pairs(fetches: DataFrame) -> DataFrame:
    """Per title: latest fetch, days between fetches that differ, and total days between those that do not."""
    daily = fetches.groupBy("movie_id", utc_day("fetched_at").alias("day")).agg(
        F.max("fetched_at").alias("at"), F.max_by(F.struct(*VALUES), F.struct("fetched_at", "page_id")).alias("record")
    )
    in_order = Window.partitionBy("movie_id").orderBy("day")
    pairs = daily.select(
        "movie_id", "at", _days_between(F.lag("at").over(in_order), F.col("at")).alias("days"),
        (~F.lag("record").over(in_order).eqNullSafe(F.col("record"))).alias("changed"),
    )
    return pairs.groupBy("movie_id").agg(
        F.max("at").alias("last_at"), F.count("days").alias("pairs"),
        F.collect_list(F.when(F.col("changed"), F.col("days"))).alias("changed_after"),
        F.coalesce(F.sum(F.when(~F.col("changed"), F.col("days"))), F.lit(0.0)).alias("unchanged_days"),
        F.coalesce(F.sum("days"), F.lit(0.0)).alias("all_days"),
    )


def _likeliest_rate(usual: float) -> Column:
    """Changes a day that best explain a title's pairs, drawn towards the ``usual`` rate of all titles.

    The slope of the log-likelihood over the logarithm of the rate falls steadily, so
    halving an interval around its zero finds the one maximum.
    """
    times, same, m = F.col("changed_after"), F.col("unchanged_days"), F.lit(usual)
    # Below the least rate the slope is surely positive, above the greatest surely negative.
    least = F.least(m / 3, F.coalesce(0.5 / F.nullif(same, F.lit(0.0)), m))
    steep = (2 * F.log(2.0 * F.size(times) + 2) + 2) / F.array_min(times)
    greatest = F.greatest(3 * m, F.coalesce(steep, m))

    def slope(rate: Column) -> Column:
        changed = F.aggregate(times, F.lit(0.0), lambda total, days: total + rate * days / F.expm1(rate * days))
        return changed - rate * same + (m - rate) / (m + rate)

    def halve(bounds: Column, _: Column) -> Column:
        middle = (bounds["low"] + bounds["high"]) / 2
        return F.when(slope(F.exp(middle)) > 0, F.struct(middle.alias("low"), bounds["high"].alias("high"))).otherwise(
            F.struct(bounds["low"].alias("low"), middle.alias("high"))
        )

    start = F.struct(F.log(least).alias("low"), F.log(greatest).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda bounds: F.exp(bounds["low"]))


def title_staleness(fetches: DataFrame) -> DataFrame:
    """``movie_id, last_at, changes, rate, stale`` for every title with a usable fetch.

    ``rate`` is in changes a day; a title fetched on one day only has the usual rate of
    all titles. ``stale`` is the chance that the record has changed between the title's
    latest fetch and the latest fetch of any title. Both are NULL if no title was fetched
    on two days. ``fetches``: a typed record per usable fetch.
    """
    titles = write_and_read(_daily_pairs(fetches), "title-changes")
    seen = titles.agg(
        F.sum(F.size("changed_after")).alias("changes"), F.sum("all_days").alias("days"), F.max("last_at").alias("now")
    ).select("changes", "days", F.unix_micros("now").alias("now")).first()
    if not seen["days"]:
        rate = F.lit(None).cast("double")
    elif not seen["changes"]:
        rate = F.lit(0.0)
    else:
        usual = seen["changes"] / seen["days"]
        rate = F.when(F.col("pairs") == 0, F.lit(usual)).otherwise(_likeliest_rate(usual))
    age = _days_between(F.col("last_at"), F.timestamp_micros(F.lit(seen["now"]).cast("bigint")))
    return titles.select(
        "movie_id", "last_at", F.size("changed_after").cast("bigint").alias("changes"), rate.alias("rate")
    ).withColumn("stale", -F.expm1(-F.col("rate") * age))
