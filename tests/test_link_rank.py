"""Ranks in the link graph against the exact solution of their equations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinecrawl.operators.link_rank import link_ranks
from cinecrawl.plans import jobs


def _exact(links, nodes):
    every = sorted({n for link in links for n in link} | set(nodes))
    place = {n: k for k, n in enumerate(every)}
    follow = np.zeros((len(every), len(every)))
    for a, b in links:
        follow[place[b], place[a]] = 1
    out = follow.sum(axis=0)
    follow = np.where(out > 0, follow / np.maximum(out, 1), 1 / len(every))
    ranks = np.linalg.solve(np.eye(len(every)) - 0.85 * follow, np.full(len(every), 0.15 / len(every)))
    return dict(zip(every, ranks))


def _check(spark, links, nodes=()):
    frame = spark.createDataFrame(sorted(links), "src string, dst string")
    got = link_ranks(frame, spark.createDataFrame([(n,) for n in nodes], "node string")).collect()
    wanted = _exact(links, nodes)
    assert len(got) == len(wanted)
    for row in got:
        assert row["rank"] == pytest.approx(wanted[row["node"]], rel=1e-4)
    assert sum(r["rank"] for r in got) == pytest.approx(1)


def test_cycles_dead_ends_and_unlinked_nodes(spark):
    cycle = {("a", "b"), ("b", "c"), ("c", "a"), ("c", "end"), ("start", "a"), ("x", "y"), ("y", "x")}
    _check(spark, cycle, ["alone", "a", "end"])


def test_hub_and_random_links(spark):
    rng = random.Random(3)
    links = {(f"n{rng.randrange(150)}", f"n{rng.randrange(300)}") for _ in range(700)}
    links |= {(f"n{k}", "hub") for k in range(200)} | {("hub", f"n{k}") for k in range(0, 300, 7)}
    _check(spark, {(a, b) for a, b in links if a != b})


def test_no_links(spark):
    none = spark.createDataFrame([], "src string, dst string")
    nodes = spark.createDataFrame([("a",), ("b",)], "node string")
    assert {tuple(r) for r in link_ranks(none, nodes).collect()} == {("a", 0.5), ("b", 0.5)}
    assert link_ranks(none, nodes.where("false")).collect() == []


def test_ranks_every_frontier_row_once(spark, small_dir):
    got = jobs.frontier_priority(spark, small_dir)
    assert got.where(F.col("rank") > 0).count() == got.count()
    wanted = {tuple(r) for r in jobs.crawl_frontier(spark, small_dir).collect()}
    assert sorted((r["url"], r["reason"]) for r in got.collect()) == sorted(wanted)
