"""Days on which fields broke: every possible split of short series, planted breaks, and steady data."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cinecrawl.operators.breaks import BREAK_COST, _cost, best_periods, daily_missing, extraction_breaks
from cinecrawl.operators.pages import parsed_fetches
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.schemas import CRAWL_PAGES
from cinecrawl.site import DEFAULT_SITE


def _total(pages, missing, starts):
    ends = [*starts[1:], len(pages)]
    parts = [_cost(np.float64(sum(pages[a:b])), np.float64(sum(missing[a:b]))) for a, b in zip(starts, ends)]
    return sum(parts) + BREAK_COST * (len(starts) - 1)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 60), st.floats(0, 1)), min_size=1, max_size=8))
def test_no_split_is_cheaper(days):
    pages = [n for n, _ in days]
    missing = [round(n * share) for n, share in days]
    found = best_periods(np.array(pages), np.array(missing))
    splits = [[0, *c] for k in range(len(days)) for c in combinations(range(1, len(days)), k)]
    assert _total(pages, missing, found) <= min(_total(pages, missing, s) for s in splits) + 1e-9


def _crawl(spark, lost_from, lost_until):
    """Made-up title pages, 40 a day for 12 days, whose rating is not shown between the given days."""
    rows = []
    for day in range(12):
        for k in range(40):
            rating = "" if lost_from <= day < lost_until else '<span itemprop="ratingValue">7.1</span>'
            rows.append((
                day * 40 + k, f"{DEFAULT_SITE.base_url}/title/tt{k:07d}/", dt.datetime(2026, 5, 1 + day, k % 24), 200,
                f'<div class="title_wrapper"><h1>Film</h1></div>{rating}',
            ))
    return parsed_fetches(spark.createDataFrame(rows, CRAWL_PAGES))


def test_finds_loss_and_return(spark):
    rows = extraction_breaks(_crawl(spark, 4, 9)).collect()
    assert {tuple(r) for r in rows} == {
        ("title", "score", dt.date(2026, 5, 5), 0.0, 1.0), ("title", "score", dt.date(2026, 5, 10), 1.0, 0.0),
    }


def test_steady_shares_have_no_breaks(spark):
    assert extraction_breaks(_crawl(spark, 0, 12)).collect() == []
    assert extraction_breaks(_crawl(spark, 0, 0).where("false")).collect() == []


def test_one_day_counts_as_the_extraction_report_does(spark, small_dir):
    """Counted over chosen pages only, the days add up to the report of the same pages."""
    days = daily_missing(CrawlInputs(spark, small_dir).fields).groupBy("kind", "field").sum("pages", "missing")
    assert {tuple(r) for r in days.collect()} == {tuple(r) for r in jobs.extraction_report(spark, small_dir).collect()}
