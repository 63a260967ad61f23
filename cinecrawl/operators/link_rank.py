"""How strongly the crawled pages link to each page: the chance that a random reader is on it.

The reader follows one of the page's links most of the time and otherwise starts again
anywhere. Readers on a page without links always start again anywhere, which raises all
pages by the same factor, so it is left out until the ranks are brought to a sum of 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.session import write_and_read

FOLLOW = 0.85
STEPS_PER_ROUND = 5
# Greatest relative change in a round at which ranks count as settled.
SETTLED = 1e-5


def page_links(listings: DataFrame, listing_links: DataFrame, next_edges: DataFrame,
               credits: DataFrame, films: DataFrame) -> DataFrame:
    """``src, dst``: each link between listings (by URL), titles and people (by id) once.

    ``listings``: page id and URL of the crawled listings.
    """
    titles = listing_links.join(listings.select(F.col("page_id").alias("listing_page_id"), F.col("url").alias("src")),
                                "listing_page_id").select("src", F.col("movie_id").alias("dst"))
    return (
        titles.unionByName(next_edges.select(F.col("url").alias("src"), F.col("next_url").alias("dst")))
        .unionByName(credits.select(F.col("movie_id").alias("src"), F.col("person_id").alias("dst")))
        .unionByName(films.select(F.col("person_id").alias("src"), F.col("movie_id").alias("dst")))
        .where(F.col("src") != F.col("dst")).distinct()
    )


def _step(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Weights of all nodes that ``links`` lead to; a node without a weight has 1, as nothing links to it."""
    known = weights.select(F.col("node").alias("src"), "weight")
    passed = F.coalesce("weight", F.lit(1.0)) / F.col("links")
    return links.join(known, "src", "left").groupBy(F.col("dst").alias("node")).agg(
        (1 + FOLLOW * F.sum(passed)).alias("weight")
    )


def link_ranks(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, rank`` for every end of ``links`` and every row of ``nodes``; all ranks add up to 1.

    ``links`` holds each link once. Only links to nodes that link on are followed round
    by round; all others get their rank in one last step.
    """
    out = links.groupBy("src").agg(F.count(F.lit(1)).alias("links"))
    onward = out.select(F.col("src").alias("dst"), F.lit(True).alias("onward"))
    counted = write_and_read(links.join(out, "src").join(onward, "dst", "left"), "counted-links")
    inner = write_and_read(counted.where("onward").select("src", "dst", "links"), "inner-links")
    weights = write_and_read(inner.select(F.col("dst").alias("node"), F.lit(1.0).alias("weight")).distinct(), "link-weights")
    change = 1.0
    while change > SETTLED:
        later = weights.withColumnRenamed("weight", "before")
        stepped = weights
        for _ in range(STEPS_PER_ROUND):
            stepped = _step(inner, stepped)
        both = write_and_read(stepped.join(later, "node"), "link-weights")
        change = both.agg(F.max(1 - F.col("before") / F.col("weight"))).first()[0] or 0.0
        weights = both.select("node", "weight")

    every = counted.select(F.col("src").alias("node")).unionByName(nodes.select("node")).distinct()
    final = write_and_read(
        every.join(_step(counted, weights), "node", "full_outer").select("node", F.coalesce("weight", F.lit(1.0)).alias("weight")),
        "link-ranks",
    )
    total = final.agg(F.sum("weight")).first()[0] or 1.0
    return final.select("node", (F.col("weight") / total).alias("rank"))
