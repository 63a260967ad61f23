"""Graph jobs over the mid-size crawl against plain-Python versions, and results that do not
depend on input order or partitioning."""

from __future__ import annotations

from collections import defaultdict

from cinecrawl.operators import listings, pages, titles
from cinecrawl.plans import jobs
from cinecrawl.plans.inputs import CrawlInputs
from cinecrawl.sources import tables
from tests.compare import _norm
from tests.test_graph import union_find_components


def test_pagination_reach_and_chains_equal_walks(spark, mid_dir):
    crawl = CrawlInputs(spark, mid_dir, kinds=("listing",))
    nodes = {r.url for r in crawl.chosen.where("kind = 'listing'").collect()}
    succ = {r.url: r.next_url for r in crawl.edges.collect() if r.next_url in nodes}
    seeds = {r.url for r in listings.offset_seed_urls(tables.read_genre_ranges(spark, mid_dir)).collect()}
    seeds |= {r.url for r in listings.cursor_seed_urls(tables.read_genre_cursors(spark, mid_dir)).collect()}

    def walk(start):
        seen, node, depth = {}, start, 0
        while node is not None and node not in seen:
            seen[node] = depth
            node, depth = succ.get(node), depth + 1
        return seen

    want = {(s, u): d for s in seeds if s in nodes for u, d in walk(s).items()}
    got = {(r.seed_url, r.url): r.depth for r in jobs.pagination_reach(spark, mid_dir).collect()}
    assert got == want

    targets = set(succ.values())
    want = {}
    for head in nodes - targets:
        seen = walk(head)
        last = [u for u in seen if u not in succ]
        want[head] = (len(seen), last[0] if last else None)
    got = {r.head_url: (r.pages, r.last_url) for r in jobs.listing_chain_lengths(spark, mid_dir).collect()}
    assert got == want


def test_co_star_components_and_distance_on_the_catalog(spark, mid_dir):
    catalog = CrawlInputs(spark, mid_dir, kinds=("title", "listing")).catalog.collect()
    nodes, edges = set(), set()
    for m in catalog:
        cast = sorted({a for a in (m.actor_1_id, m.actor_2_id, m.actor_3_id) if a})
        nodes.update(cast)
        edges.update((a, b) for i, a in enumerate(cast) for b in cast[i + 1:])
    labels = union_find_components(sorted(nodes), sorted(edges))
    sizes = defaultdict(int)
    for c in labels.values():
        sizes[c] += 1
    got = {r.actor_id: (r.component, r.size) for r in jobs.co_star_components(spark, mid_dir).collect()}
    assert got == {n: (c, sizes[c]) for n, c in labels.items()}


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    crawl = tables.read_pages(spark, small_dir)

    def rows(df):
        return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)

    results = []
    for parts in (1, 5, 13):
        shuffled = crawl.repartition(parts)
        fields = pages.parsed_pages(shuffled)
        results.append((rows(pages.dedupe_pages(shuffled)), rows(titles.title_extract(fields)),
                        rows(listings.listing_links(fields))))
    assert results[0] == results[1] == results[2]


def test_pagination_reach_job_with_max_depth(spark, mid_dir):
    full = {(r.seed_url, r.url): r.depth for r in jobs.pagination_reach(spark, mid_dir).collect()}
    near = {(r.seed_url, r.url): r.depth for r in jobs.pagination_reach(spark, mid_dir, max_depth=1).collect()}
    assert near == {k: d for k, d in full.items() if d <= 1}
