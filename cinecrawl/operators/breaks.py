"""Days on which a field began or ceased to be missing from the crawled pages.

Fetches are counted per page kind, field and day, so what is compared is a short series:
one point per day. It is split into periods of steady shares such that the periods'
likelihood pays for every break.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.urls import title_id_of_href
from cinecrawl.operators.people import listed_titles
from cinecrawl.operators.reports import TITLE_REPORT_FIELDS, is_missing, utc_day
from cinecrawl.operators.titles import title_record_columns

BREAK_COST = 10.0


def _flags(missing: dict[str, Column]) -> Column:
    return F.array(*[F.struct(F.lit(f).alias("field"), m.alias("missing")) for f, m in missing.items()])


def missing_fields(fetches: DataFrame) -> DataFrame:
    """``kind, page_key, page_id, fetched_at, flags``: which report fields each parsed fetch lacks."""
    about = ["kind", "page_key", "page_id", "fetched_at"]
    titles = fetches.where(F.col("kind") == "title").select(*about, *title_record_columns())
    found = titles.select(*about, _flags({f: is_missing(F.col(f)) for f in TITLE_REPORT_FIELDS}).alias("flags"))
    listed = listed_titles()
    people = fetches.where(F.col("kind") == "person").select(*about, _flags({
        "name": is_missing(F.col("person_name")),
        "titles": F.size(F.concat(listed["actor"], listed["director"])) <= 0,
    }).alias("flags"))
    linked = F.exists("title_hrefs", lambda href: title_id_of_href(href).isNotNull())
    listings = fetches.where(F.col("kind") == "listing").select(
        *about, _flags({"links": ~F.coalesce(linked, F.lit(False))}).alias("flags")
    )
    return found.unionByName(people).unionByName(listings)


def daily_missing(fetches: DataFrame) -> DataFrame:
    """``kind, field, day, pages, missing``; a page counts once a UTC day, as its latest fetch shows it."""
    latest = missing_fields(fetches).groupBy("kind", "page_key", utc_day("fetched_at").alias("day")).agg(
        F.max_by("flags", F.struct("fetched_at", "page_id")).alias("flags")
    )
    return latest.select("kind", "day", F.explode("flags").alias("f")).groupBy("kind", "f.field", "day").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if("f.missing").alias("missing")
    )


def _cost(pages: np.ndarray, missing: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of periods under their own share of missing values."""
    present = pages - missing
    return -(missing * np.log(np.maximum(missing, 1) / pages) + present * np.log(np.maximum(present, 1) / pages))


def best_periods(pages: np.ndarray, missing: np.ndarray, break_cost: float = BREAK_COST) -> list[int]:
    """Where the periods of the cheapest split start, the first one (0) included."""
    pages, missing = (np.concatenate([[0], np.cumsum(v)]).astype(float) for v in (pages, missing))
    best, start = np.zeros(len(pages)), np.zeros(len(pages), dtype=int)
    best[0] = -break_cost
    for end in range(1, len(pages)):
        total = best[:end] + break_cost + _cost(pages[end] - pages[:end], missing[end] - missing[:end])
        start[end] = int(total.argmin())
        best[end] = total[start[end]]
    starts, end = [], len(pages) - 1
    while end:
        end = int(start[end])
        starts.append(end)
    return starts[::-1]


def extraction_breaks(fetches: DataFrame, break_cost: float = BREAK_COST) -> DataFrame:
    """One row per kind, field and day on which the share of missing values changed, with both shares.

    ``fetches``: parsed fields of every usable fetch. A higher ``break_cost`` asks for
    stronger evidence.
    """

    def split(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day")
        pages, missing = series["pages"].to_numpy(), series["missing"].to_numpy()
        starts = best_periods(pages, missing, break_cost)
        shares = np.add.reduceat(missing, starts) / np.add.reduceat(pages, starts)
        return pd.DataFrame({
            "kind": series["kind"].iloc[0], "field": series["field"].iloc[0], "day": series["day"].iloc[starts[1:]],
            "share_before": shares[:-1], "share_after": shares[1:],
        })

    return daily_missing(fetches).groupBy("kind", "field").applyInPandas(
        split, "kind string, field string, day date, share_before double, share_after double"
    )
