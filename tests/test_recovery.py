"""Title records read without fixed selectors, on pages as they are and with all markup renamed."""

from __future__ import annotations

import hashlib
import os
import re

import pyarrow.parquet as pq
import pytest

from cinecrawl.operators.recovery import recover_titles
from cinecrawl.plans import jobs
from cinecrawl.schemas import CRAWL_PAGES
from cinecrawl.sources import tables

KEPT_TAGS = {"html", "head", "meta", "script", "style", "br"}


def _new(name):
    return "x" + hashlib.md5(name.encode()).hexdigest()[:6]


def renamed(html):
    """The page with other tags, attributes and attribute values; texts and link targets as they were."""

    def attribute(match):
        value = match[3] if "/" in match[3] or match[3].isdigit() else _new(match[3])
        return f" {_new(match[1])}={match[2]}{value}{match[2]}"

    def tag(match):
        if match[2].lower() in KEPT_TAGS:
            return match[0]
        return f"<{match[1]}{_new(match[2])}{re.sub(r' ([a-z-]+)=([\"\'])(.*?)\2', attribute, match[3])}>"

    parts = re.split(r"(<script.*?</script>|<!--.*?-->)", html, flags=re.S)
    return "".join(p if k % 2 else re.sub(r"<(/?)([a-zA-Z][a-zA-Z0-9]*)([^<>]*)>", tag, p) for k, p in enumerate(parts))


@pytest.mark.parametrize("layout", ["known", "new", "both"])
def test_records_equal_those_of_fixed_selectors(spark, layout):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = pq.read_table(f"{folder}/crawl_pages.parquet", filters=[("http_status", "=", 200)]).to_pylist()
    # Only the busiest title is fetched very often; its other fetches would slow the test without adding a page.
    rows = [r for r in rows if "/title/tt" in r["url"] and (r["page_id"] % 20 == 0 or "tt0417318" not in r["url"])]
    for row in rows:
        digits = re.search(r"tt(\d+)", row["url"])[1]
        if row["html"] and (layout == "new" or (layout == "both" and int(digits) % 2)):
            row["html"] = renamed(row["html"])
    pages = spark.createDataFrame([tuple(r[c] for c in CRAWL_PAGES.fieldNames()) for r in rows], CRAWL_PAGES)
    found, report = recover_titles(pages, tables.read_stored_movies(spark, folder))
    found = {r["movie_id"]: r for r in found.collect()}
    want = [r for r in jobs.title_extract(spark, folder).collect() if r["movie_id"] in found]
    assert len(want) > 1000
    for half in (0, 1):
        own = [r for r in want if int(r["movie_id"][2:]) % 2 == half]
        for field in want[0].__fields__:
            same = sum(r[field] == found[r["movie_id"]][field] for r in own) / len(own)
            assert same >= (0.9 if field.startswith(("actor", "director")) else 0.95), (field, half, same)
    places = report.collect()
    assert len({r["layout"] for r in places if r["pages"] >= 100 and r["layout"]}) == (2 if layout == "both" else 1)
    assert all(r["matches"] <= r["known"] <= r["pages"] for r in places)


def test_no_pages_or_no_stored_movies(spark, small_dir):
    pages, stored = tables.read_pages(spark, small_dir), tables.read_stored_movies(spark, small_dir)
    assert recover_titles(pages.where("false"), stored)[0].collect() == []
    unread = recover_titles(pages, stored.where("false"))[0].collect()
    assert unread and {tuple(r)[1:] for r in unread} == {(None,) * 10}
