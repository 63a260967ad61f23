"""Parsing pages takes memory for a few MB of html, not for a whole batch."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from cinecrawl.functions import html_fields, html_places
from cinecrawl.session import BATCH_BYTES
from cinecrawl.sources import extracted
from cinecrawl.streaming.output import run_available


def _batch(pages: int) -> pa.RecordBatch:
    # Made-up title pages of 50 KB, nearly all of it one text.
    return pa.RecordBatch.from_pydict({
        "page_key": [f"tt{k:07}" for k in range(pages)], "page_id": list(range(pages)), "fetched_at": [0] * pages,
        "kind": ["title"] * pages,
        "html": [f'<div class="title_wrapper"><h1>T{k}</h1></div><p>{"x" * 50_000}</p>' for k in range(pages)],
    })


@pytest.mark.parametrize("parse", [
    lambda batches: html_fields.extract_batches(batches, ("page_key", "kind"), earliest_only=True),
    html_places.place_batches,
])
def test_a_large_batch_is_parsed_in_pieces(parse):
    batch = _batch(800)
    tracemalloc.start()
    rows = sum(part.num_rows for part in parse([batch]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 800
    assert peak < 20 << 20


def test_a_long_filmography_is_read_without_a_tree():
    # Made-up person page that lists 20,000 titles.
    rows = "".join(f'<div class="row"><b><a href="/title/tt{k:07}/">T</a></b><br></div>' for k in range(20_000))
    html = f'<span class="itemprop">Jo</span><div>{rows}</div><div id="filmo-head-director"></div><div>{rows}</div>'
    tracemalloc.start()
    fields = html_fields.page_fields("person", html)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert fields["person_name"] == "Jo"
    assert fields["directed_hrefs"] == [f"/title/tt{k:07}/" for k in range(20_000)]
    assert peak < 4 * len(html)


def test_choosing_the_earliest_fetches_copies_no_long_page():
    # Made-up fetches: one page of 40 MB, and a short one fetched twice.
    batch = pa.RecordBatch.from_pydict({
        "page_key": ["nm1", "nm2", "nm2"], "page_id": [1, 2, 3], "fetched_at": [0, 5, 4], "html": ["x" * 40_000_000, "b", "c"],
    })
    before = pa.total_allocated_bytes()
    kept = []
    for part in html_fields.html_slices(batch, earliest_only=True):
        assert pa.total_allocated_bytes() - before < 1 << 20
        kept += part.column("page_id").to_pylist()
    assert kept == [1, 3]


def _batch_sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})


SIZES = T.StructType([T.StructField("rows", T.LongType()), T.StructField("size", T.LongType())])


@pytest.mark.parametrize("streamed", [False, True])
def test_workers_get_a_few_mb_of_pages_at_a_time(spark, tmp_path, streamed):
    # Made-up pages of 50 KB.
    pages, out = str(tmp_path / "pages"), str(tmp_path / "sizes")
    spark.range(400, numPartitions=1).selectExpr("id", "repeat(char(97 + id % 26), 50000) AS html").write.parquet(pages)
    before = spark.conf.get(BATCH_BYTES)
    if streamed:
        sizes = spark.readStream.schema("id long, html string").parquet(pages).mapInArrow(_batch_sizes, SIZES)
        run_available(sizes.writeStream.format("parquet").option("path", out), str(tmp_path / "checkpoint"))
        found = spark.read.parquet(out).collect()
    else:
        sizes = spark.read.parquet(pages).mapInArrow(_batch_sizes, SIZES)
        found = extracted.shared_table(spark, "batch_sizes", tmp_path.name, lambda: sizes, SIZES).collect()
    assert sum(r["rows"] for r in found) == 400
    assert max(r["size"] for r in found) < 5 << 20
    assert spark.conf.get(BATCH_BYTES) == before
