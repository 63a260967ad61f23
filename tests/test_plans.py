"""Plan shape: one Python stage for extraction, none in the jobs that read the shared fields."""

from __future__ import annotations

import pytest

from cinecrawl.operators import pages
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_has_one_python_stage(spark, small_dir):
    plan = plan_of(pages.parsed_pages(tables.read_pages(spark, small_dir)))
    assert plan.count("MapInArrow") == 1
    assert "CartesianProduct" not in plan


@pytest.mark.parametrize("name", [
    "title_extract", "person_scores", "score_history", "movie_features", "missing_titles", "crawl_frontier",
    "resolve_links", "co_star_pairs", "genre_summary", "top_people", "rating_drift",
])
def test_jobs_on_shared_fields_run_no_python(spark, small_dir, name):
    CrawlInputs(spark, small_dir).fields.count()
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "MapInArrow" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
