"""Connected groups over links, for links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.llm.common import stored


def connected_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``): the smallest node it can reach.

    Each round hooks every node to its smallest neighbour, follows the hooks to their
    ends and replaces nodes by those ends, so that only links between groups are left.
    A node with very many links costs one row per task in the hooking step.
    """
    left = stored(links.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "links")
    roots = None
    while left.take(1):
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(
            both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
            .select("node", F.least("node", "b").alias("root")), "hooks",
        )
        while True:
            nexts = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            moved = hooks.join(nexts, "root").where(F.col("root") != F.col("next"))
            if not moved.take(1):
                break
            hooks = stored(hooks.join(nexts, "root").select("node", F.col("next").alias("root")), "hooks")
        if roots is None:
            roots = hooks
        else:
            later = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(
                roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root")), "roots"
            )
        ends = [hooks.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root")) for side in ("a", "b")]
        left = stored(
            left.join(ends[0], "a").join(ends[1], "b").where(F.col("a_root") != F.col("b_root"))
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "links",
        )
    return roots if roots is not None else left.select(F.col("a").alias("node"), F.col("b").alias("root"))


class LocalGroups:
    """Connected groups of the few rows compared in one task; ``label`` is equal within a group."""

    def __init__(self, size: int):
        import numpy as np

        self.label = np.arange(size)

    def join(self, a: int, b: int) -> None:
        low, high = sorted((int(self.label[a]), int(self.label[b])))
        if low != high:
            self.label[self.label == high] = low
