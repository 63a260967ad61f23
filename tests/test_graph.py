"""Graph jobs against plain-Python versions: components, hop distances, listing chains."""

from __future__ import annotations

import random

import pytest

from cinecrawl.operators import listings


def union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def random_graph(seed, n_nodes, n_edges):
    rng = random.Random(seed)
    nodes = [f"nm{rng.randrange(10**7):07d}" for _ in range(n_nodes)]
    nodes = sorted(set(nodes))
    edges = set()
    for _ in range(n_edges):
        a, b = rng.sample(nodes, 2)
        edges.add((min(a, b), max(a, b)))
    return nodes, sorted(edges)


def _catalog(spark, casts):
    rows = [(f"tt{i:07d}", None, *(list(c) + [None] * (3 - len(c)))) for i, c in enumerate(casts)]
    return spark.createDataFrame(rows, "movie_id string, score decimal(3,1), actor_1_id string, actor_2_id string, actor_3_id string")


def _listing_frames(spark, urls, edges):
    chosen = spark.createDataFrame([("listing", u) for u in urls], "kind string, url string")
    edge_df = spark.createDataFrame(edges, "url string, next_url string")
    return chosen, edge_df


def test_pagination_reach_long_chain_and_cycle(spark):
    chain = [f"https://films.example.com/search/title/?genres=drama&start={50 * i + 1}" for i in range(1000)]
    loop = [f"https://films.example.com/search/title/?genres=war&after=C{i}%3D%3D" for i in range(5)]
    edges = list(zip(chain, chain[1:])) + list(zip(loop, loop[1:] + loop[:1]))
    # A next link to a page that was never fetched ends nothing and adds no node.
    edges.append((chain[-1], "https://films.example.com/search/title/?genres=drama&start=50001"))
    chosen, edge_df = _listing_frames(spark, chain + loop, edges)
    seeds = spark.createDataFrame([(chain[0],), (loop[2],), ("https://films.example.com/unfetched",)], "url string")
    got = {(r.seed_url, r.url): r.depth for r in listings.pagination_reach(seeds, chosen, edge_df).collect()}
    want = {(chain[0], u): i for i, u in enumerate(chain)}
    want.update({(loop[2], loop[(2 + i) % 5]): i for i in range(5)})
    assert got == want


def test_pagination_reach_max_depth(spark):
    chain = [f"https://films.example.com/search/title/?genres=drama&start={50 * i + 1}" for i in range(40)]
    chosen, edge_df = _listing_frames(spark, chain, list(zip(chain, chain[1:])))
    seeds = spark.createDataFrame([(chain[0],), (chain[35],)], "url string")
    for max_depth in (0, 1, 5, 8, 100):
        got = {(r.seed_url, r.url): r.depth
               for r in listings.pagination_reach(seeds, chosen, edge_df, max_depth=max_depth).collect()}
        want = {(chain[s], chain[s + d]): d for s in (0, 35) for d in range(max_depth + 1) if s + d < 40}
        assert got == want, max_depth


def test_listing_chain_lengths(spark):
    chain = [f"https://films.example.com/search/title/?genres=drama&start={50 * i + 1}" for i in range(37)]
    other = ["https://films.example.com/search/title/?genres=war&start=1"]
    chosen, edge_df = _listing_frames(spark, chain + other, list(zip(chain, chain[1:])))
    got = {r.head_url: (r.pages, r.last_url) for r in listings.listing_chain_lengths(chosen, edge_df).collect()}
    assert got == {chain[0]: (37, chain[-1]), other[0]: (1, other[0])}


def test_listing_chain_lengths_with_cycles_and_shared_ends(spark):
    tail = [f"https://films.example.com/search/title/?genres=war&start={50 * i + 1}" for i in range(9)]
    loop = [f"https://films.example.com/search/title/?genres=war&after=L{i}%3D%3D" for i in range(5)]
    joined = ["https://films.example.com/search/title/?genres=war&after=J%3D%3D"]
    lone = ["https://films.example.com/search/title/?genres=war&after=S%3D%3D"]
    plain = [f"https://films.example.com/search/title/?genres=crime&start={50 * i + 1}" for i in range(4)]
    edges = [*zip(tail, tail[1:]), (tail[-1], loop[3]), *zip(loop, loop[1:] + loop[:1]), (joined[0], tail[6]),
             (lone[0], lone[0]), *zip(plain, plain[1:])]
    chosen, edge_df = _listing_frames(spark, tail + loop + joined + lone + plain, edges)
    got = {r.head_url: (r.pages, r.last_url) for r in listings.listing_chain_lengths(chosen, edge_df).collect()}
    assert got == {tail[0]: (14, None), joined[0]: (9, None), plain[0]: (4, plain[-1])}
