"""Source divergence against DuckDB SQL that compares all pairs word by word."""

from __future__ import annotations

import random

import duckdb
import pytest

from cinecrawl.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value int, item string"


def _stated(path):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    return sorted(con.execute(divergence.REFERENCE_SQL.read_text()).fetchall())


def _same(spark, path, **options):
    found = divergence.source_divergence(spark.read.parquet(path), **options).collect()
    assert sorted(tuple(r) for r in found) == _stated(path)


def test_equals_sql_on_documents(spark, mid_dir):
    _same(spark, f"{mid_dir}/documents.parquet")


@pytest.mark.parametrize("block", [1_000_000, 7])
def test_equals_sql_on_odd_rows(spark, tmp_path, monkeypatch, block):
    """Made-up rows: NULL keys, a language without kept words, sources without words, repeated rows, long texts."""
    rng = random.Random(5)
    words = "Haus und Été naïve the river mill x1y don't Ünder été".split()
    rows = [
        (k, " ".join(rng.choice(words) for _ in range(rng.randrange(40))), rng.choice(["de", "fr", None]),
         rng.choice(["a", "b", "c", "", None]), 1, "clash") for k in range(80)
    ]
    rows += [(90, "rare", "xx", "a", 1, ""), (91, None, "xx", "b", 1, ""), (92, "12 34", "fr", "digits", 1, "")] * 2
    rows += [(95, "the river " * 30_000, "fr", "a", 1, "")]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(path)
    monkeypatch.setattr(divergence, "BLOCK_ENTRIES", block)
    monkeypatch.setattr(divergence, "CELLS", 16)
    _same(spark, path + "/*.parquet")


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
