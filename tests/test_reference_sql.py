"""Jobs that can be stated directly in SQL over the input tables equal their DuckDB SQL."""

from __future__ import annotations

import pytest

from cinecrawl.plans import jobs
from cinecrawl.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, mid_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, mid_dir), mid_dir, reference_sql(name))


@pytest.mark.parametrize("name", ["dedupe_pages", "classify_pages", "pending_people", "history_totals"])
def test_small_folder_matches_reference_sql(spark, small_dir, name):
    job = getattr(jobs, name)
    assert_same_rows(job(spark, small_dir), small_dir, reference_sql(name))
