"""Traversal operators against brute-force enumeration on small made-up graphs."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest

from coinweave.operators import traversal as TR
from coinweave.plans import paths

# Made up for the test: addresses a..h, transactions t1..t6, with a parallel payment edge,
# change back to the payer and a cycle.
IN = [("addr:a", "tx:t1", 0), ("addr:b", "tx:t1", 1), ("addr:c", "tx:t2", 0), ("addr:c", "tx:t3", 0),
      ("addr:d", "tx:t4", 0), ("addr:e", "tx:t5", 0), ("addr:g", "tx:t6", 0)]
OUT = [("tx:t1", "addr:c", 0), ("tx:t1", "addr:c", 1), ("tx:t1", "addr:a", 2), ("tx:t2", "addr:d", 0),
       ("tx:t3", "addr:d", 0), ("tx:t3", "addr:e", 1), ("tx:t4", "addr:a", 0), ("tx:t5", "addr:f", 0),
       ("tx:t6", "addr:h", 0)]


@pytest.fixture(scope="module")
def edges(spark):
    ie = spark.createDataFrame(IN, "src string, dst string, rank bigint")
    oe = spark.createDataFrame(OUT, "src string, dst string, rank bigint")
    return ie, oe


def adjacency():
    adj = defaultdict(list)
    for s, d, r in IN:
        adj[s].append(("i", d, r))
    for s, d, r in OUT:
        adj[s].append(("o", d, r))
    return adj


def hop_bfs(seed, max_hops):
    spend, pay = defaultdict(set), defaultdict(set)
    for s, d, _ in IN:
        spend[s].add(d)
    for s, d, _ in OUT:
        pay[s].add(d)
    dist, q = {seed: 0}, deque([seed])
    while q:
        a = q.popleft()
        if dist[a] == max_hops:
            continue
        for t in spend[a]:
            for b in pay[t]:
                if b not in dist:
                    dist[b] = dist[a] + 1
                    q.append(b)
    return {b: h for b, h in dist.items() if h > 0}


def walks(src, dst, max_steps):
    adj, out = adjacency(), []

    def go(v, path, ranks, used):
        if len(ranks) and v == dst:
            out.append((tuple(path), tuple(ranks)))
        if len(ranks) == max_steps:
            return
        for kind, w, r in adj[v]:
            eid = (kind, v, w, r)
            if eid not in used:
                go(w, path + [w], ranks + [r], used | {eid})

    go(src, [src], [], frozenset())
    return out


def test_k_hop_matches_bfs(spark, edges):
    seeds = spark.createDataFrame([("addr:a",), ("addr:c",)], "seed string")
    got = {(r.seed, r.address): r.hops for r in TR.address_k_hop(*edges, seeds, max_hops=3).collect()}
    want = {(s, b): h for s in ("addr:a", "addr:c") for b, h in hop_bfs(s, 3).items()}
    assert got == want


def test_k_hop_budget_fails_loudly(spark, edges):
    seeds = spark.createDataFrame([("addr:a",)], "seed string")
    with pytest.raises(TR.TraversalBudgetExceeded):
        TR.address_k_hop(*edges, seeds, max_hops=3, budget=0).collect()


def test_paths_match_brute_force(spark, edges):
    pairs = [("addr:a", "addr:e"), ("addr:a", "addr:a"), ("addr:b", "addr:d"), ("addr:g", "addr:a")]
    pdf = spark.createDataFrame(pairs, "src string, dst string")
    got = {(r.src, r.dst, tuple(r.path), tuple(r.ranks)) for r in TR.find_paths(*edges, pdf, max_steps=4).collect()}
    want = {(s, d, p, r) for s, d in pairs for p, r in walks(s, d, 4)}
    assert got == want
    short = {(r.src, r.dst, tuple(r.path), tuple(r.ranks)) for r in TR.shortest_paths(*edges, pdf, max_steps=6).collect()}
    want_short = {(s, d, (s,), ()) for s, d in pairs if s == d}
    for s, d in pairs:
        ws = walks(s, d, 6)
        if ws and s != d:
            m = min(len(r) for _, r in ws)
            want_short |= {(s, d, p, r) for p, r in ws if len(r) == m}
    assert short == want_short


def test_distance(spark, edges):
    pairs = spark.createDataFrame([("addr:a", "addr:f"), ("addr:a", "addr:a"), ("addr:a", "addr:h")],
                                  "src string, dst string")
    got = {(r.src, r.dst): r.hops for r in TR.address_distance(*edges, pairs, max_hops=3).collect()}
    assert got == {("addr:a", "addr:f"): 3, ("addr:a", "addr:a"): 0, ("addr:a", "addr:h"): None}


def test_components_match_union_find(spark):
    pairs = [("addr:a", "tx:1"), ("addr:b", "tx:1"), ("tx:1", "addr:c"), ("addr:d", "tx:2"), ("tx:2", "addr:e"),
             ("addr:f", "tx:3"), ("addr:c", "tx:4"), ("tx:4", "addr:z")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    df = spark.createDataFrame(pairs, "a string, b string")
    got = {r.node: r.component for r in TR.connected_components(df).collect()}
    assert got == {n: find(n) for n in {x for p in pairs for x in p}}


def test_trace_funds_from_an_address_to_itself(spark, sf001):
    address = spark.read.parquet(f"{sf001}/graph_input_edges.parquet").first().src
    pairs = spark.createDataFrame([(address, address)], "src string, dst string")
    assert paths.trace_funds(spark, sf001, pairs=pairs).count() == 0
