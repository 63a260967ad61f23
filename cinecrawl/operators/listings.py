"""Listing jobs: title links with genres, next-page edges, seeds, reach along listing chains.

Listing chains can be thousands of pages long, so reach is computed with
pointer doubling: ``log2(n)`` join rounds instead of one per page, each round
checkpointed to cut lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinecrawl.functions.urls import absolute_url, genre_label, title_id_of_href
from cinecrawl.session import materialize
from cinecrawl.site import DEFAULT_SITE, Site

PAGE_SIZE = 50
LISTING_TEMPLATE = "{base}/search/title/?genres="


def listing_links(fields: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Every title link of each chosen listing page, in document order, with the listing's genre."""
    listings = fields.where(F.col("kind") == "listing")
    exploded = listings.select(
        F.col("page_id").alias("listing_page_id"),
        genre_label("url").alias("genre"),
        F.posexplode("title_hrefs").alias("pos0", "href"),
    )
    return exploded.select(
        "listing_page_id",
        (F.col("pos0") + 1).alias("pos"),
        "genre",
        title_id_of_href("href").alias("movie_id"),
        absolute_url("href", site).alias("url"),
    ).where(F.col("movie_id").isNotNull())


def next_page_edges(fields: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """(listing URL, next listing URL) for each chosen listing page with a next link."""
    return (
        fields.where((F.col("kind") == "listing") & F.col("next_href").isNotNull())
        .select("url", absolute_url("next_href", site).alias("next_url"))
    )


def movie_genres(links: DataFrame) -> DataFrame:
    """Sorted distinct genres under which each title was listed, and how many listings link it."""
    return links.groupBy("movie_id").agg(
        F.sort_array(F.collect_set("genre")).alias("genres"),
        F.countDistinct("listing_page_id").alias("listings"),
    )


def resolve_links(links: DataFrame, chosen: DataFrame) -> DataFrame:
    """Listing links joined by title id (not raw URL) to the chosen title page."""
    titles = chosen.where(F.col("kind") == "title").select(
        F.col("page_key").alias("movie_id"), F.col("page_id").alias("title_page_id")
    )
    return links.join(titles, "movie_id", "inner").select(
        "listing_page_id", "pos", "genre", "movie_id", "title_page_id"
    )


def offset_seed_urls(ranges: DataFrame, site: Site = DEFAULT_SITE, page_size: int = PAGE_SIZE,
                     template: str | None = None) -> DataFrame:
    """Listing URLs for page indexes first_page..last_page of each genre; offset = size*i + 1."""
    prefix = (template or LISTING_TEMPLATE).format(base=site.base_url)
    seeded = ranges.where(F.col("last_page") >= F.col("first_page")).select(
        "genre", F.explode(F.sequence("first_page", "last_page")).alias("page_index")
    )
    start = F.col("page_index") * page_size + 1
    return seeded.select(
        "genre", "page_index", start.alias("start"),
        F.concat(F.lit(prefix), F.col("genre"), F.lit("&start="), start.cast("string")).alias("url"),
    )


def cursor_seed_urls(cursors: DataFrame, site: Site = DEFAULT_SITE, template: str | None = None) -> DataFrame:
    """Listing URLs from opaque cursors, used verbatim with the encoded '==' tail appended."""
    prefix = (template or LISTING_TEMPLATE).format(base=site.base_url)
    return cursors.select("genre", "cursor").distinct().select(
        "genre", "cursor",
        F.concat(F.lit(prefix), F.col("genre"), F.lit("&after="), F.col("cursor"), F.lit("%3D%3D")).alias("url"),
    )


def listing_graph(chosen: DataFrame, edges: DataFrame):
    """(nodes, successor edges) of the listing chain graph.

    Nodes are chosen listing URLs; an edge is kept only when its target is a node.
    Each node has at most one successor.
    """
    nodes = chosen.where(F.col("kind") == "listing").select("url").distinct()
    succ = edges.join(nodes.withColumnRenamed("url", "next_url"), "next_url", "left_semi").select(
        F.col("url").alias("node"), F.col("next_url").alias("nxt")
    )
    return nodes, succ


def reach_from(starts: DataFrame, succ: DataFrame, node_count: int, max_depth: int | None = None) -> DataFrame:
    """All (start, node, depth) with the smallest depth at which ``node`` is reached.

    Pointer doubling: ``jump_k`` maps a node to its 2^k-th successor. Round k
    adds, for every reached (start, node, d), the node ``jump_k(node)`` at depth
    d + 2^k, then keeps the smallest depth per (start, node). After
    ceil(log2(n)) + 1 rounds every depth below 2n is covered, which covers every
    simple path and closes every cycle.

    Once rounds 0..k-1 have run, every walk position below 2^k is reached. If
    round k then adds no new (start, node) pair, the positions 2^k..2^(k+1)-1
    of every walk are missing or revisits, and since each node has at most one
    successor so are all later ones: the loop stops there, after about
    log2 of the longest chain rather than of all nodes.

    With ``max_depth`` only pages at most that many links away are kept, and
    the rounds stop once steps reach past it.
    """
    rounds = max(1, math.ceil(math.log2(max(node_count, 2))) + 1)
    if max_depth is not None:
        rounds = min(rounds, max(1, math.ceil(math.log2(max_depth + 1))))
    reached = materialize(starts.select("start", F.col("start").alias("node"), F.lit(0).alias("depth")))
    pairs = reached.count()
    jump = succ
    for k in range(rounds):
        step = 1 << k
        advanced = reached.join(jump, "node", "inner").select(
            "start", F.col("nxt").alias("node"), (F.col("depth") + step).alias("depth")
        )
        reached = materialize(
            reached.unionByName(advanced).groupBy("start", "node").agg(F.min("depth").alias("depth"))
        )
        grown = reached.count()
        if grown == pairs:
            break
        pairs = grown
        if k + 1 < rounds:
            j2 = jump.alias("a").join(jump.alias("b"), F.col("a.nxt") == F.col("b.node"), "inner")
            jump = materialize(j2.select(F.col("a.node").alias("node"), F.col("b.nxt").alias("nxt")))
    if max_depth is not None:
        reached = reached.where(F.col("depth") <= max_depth)
    return reached


def pagination_reach(seeds: DataFrame, chosen: DataFrame, edges: DataFrame,
                     max_depth: int | None = None) -> DataFrame:
    """Every chosen listing page reachable from each seed URL by next links, with its depth
    (at most ``max_depth`` links away when given)."""
    nodes, succ = listing_graph(chosen, edges)
    nodes = materialize(nodes)
    succ = materialize(succ)
    starts = seeds.select(F.col("url").alias("start")).distinct().join(
        nodes.withColumnRenamed("url", "start"), "start", "left_semi"
    )
    reached = reach_from(starts, succ, nodes.count(), max_depth)
    return reached.select(F.col("start").alias("seed_url"), F.col("node").alias("url"), F.col("depth").cast("int"))


def _follow_chains(nodes: DataFrame, succ: DataFrame, node_count: int) -> DataFrame:
    """``(node, at, steps, least, open)``: where each node's chain leads, by pointer doubling.

    Round k moves every pointer as far again, so after log2(n) rounds it is at the end of
    its chain, ``steps`` links away, or (``open``) on the cycle that the chain runs into;
    ``least`` is the smallest node passed. One row per node throughout.
    """
    state = materialize(nodes.select(F.col("url").alias("node")).join(succ, "node", "left").select(
        "node", F.coalesce("nxt", "node").alias("at"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).cast("bigint").alias("steps"),
        F.least("node", "nxt").alias("least"), F.col("nxt").isNotNull().alias("open"),
    ))
    for _ in range(math.ceil(math.log2(max(node_count, 2))) + 1):
        if not state.where("open").take(1):
            break
        ahead = state.select(
            F.col("node").alias("at"), F.col("at").alias("to"), F.col("steps").alias("more"),
            F.col("least").alias("also"), F.col("open").alias("goes_on"),
        )
        state = materialize(state.join(ahead, "at").select(
            "node", F.col("to").alias("at"), (F.col("steps") + F.col("more")).alias("steps"),
            F.least("least", "also").alias("least"), F.col("goes_on").alias("open"),
        ))
    return state


def listing_chain_lengths(chosen: DataFrame, edges: DataFrame) -> DataFrame:
    """Per chain head: pages reached (itself included) and the last page, NULL for a cycle.

    Cycles are found first, as the pages where endless chains arrive; then the same walk is
    made again with each cycle's pages as ends, and the cycle's own length is added.
    """
    nodes, succ = listing_graph(chosen, edges)
    nodes, succ = materialize(nodes), materialize(succ)
    count = nodes.count()
    heads = nodes.join(succ.select(F.col("nxt").alias("url")), "url", "left_anti").select(F.col("url").alias("node"))
    walked = _follow_chains(nodes, succ, count)
    endless = walked.where("open")
    if not endless.take(1):
        return heads.join(walked, "node").select(
            F.col("node").alias("head_url"), (F.col("steps") + 1).alias("pages"), F.col("at").alias("last_url")
        )
    on_cycle = materialize(
        endless.join(endless.select(F.col("at").alias("node")).distinct(), "node", "left_semi").select("node", "least")
    )
    sizes = on_cycle.groupBy("least").agg(F.count(F.lit(1)).alias("cycle_pages"))
    cycles = on_cycle.join(sizes, "least").select(F.col("node").alias("at"), "cycle_pages")
    to_ends = _follow_chains(nodes, succ.join(on_cycle, "node", "left_anti"), count)
    return heads.join(to_ends, "node").join(cycles, "at", "left").select(
        F.col("node").alias("head_url"), (F.col("steps") + F.coalesce("cycle_pages", F.lit(1))).alias("pages"),
        F.when(F.col("cycle_pages").isNull(), F.col("at")).alias("last_url"),
    )
