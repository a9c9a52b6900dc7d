"""Multi-hop traversal over the address/transaction graph as iterative DataFrame joins.

Each hop joins the current frontier with an edge table on a vertex id, deduplicates, removes
already-visited vertices and cuts lineage with a reliable checkpoint in the shared folder. Which
side is broadcast is left to adaptive execution, which knows their sizes in bytes. A caller may set
a budget, which raises instead of silently truncating results.

An address hop is two graph steps: address -> tx (spend edge) and tx -> address (payment edge).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinweave.functions.exprs import seeded_hash
from coinweave.session import checkpointed


class TraversalBudgetExceeded(RuntimeError):
    """The frontier or path set outgrew the stated budget; results would be truncated."""


def _check_budget(n: int, budget: int | None, what: str, step: int) -> None:
    if budget is not None and n > budget:
        raise TraversalBudgetExceeded(f"{what} holds {n} rows after step {step}, over the budget of {budget}; "
                                      "narrow the seeds or the hop limit, or raise the budget")


def first_by_hash(df: DataFrame, col: str, seed: str, n: int, alias: str) -> DataFrame:
    """The first ``n`` distinct values of ``col`` by seeded MD5, ties by value."""
    d = df.select(F.col(col).alias(alias)).distinct()
    return d.withColumn("_h", seeded_hash(alias, seed)).orderBy("_h", alias).limit(n).drop("_h")


def address_pairs(in_edges: DataFrame, out_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (address, tx) spend pairs and (tx, address) payment pairs, checkpointed once."""
    spend = checkpointed(in_edges.select(F.col("src").alias("address"), F.col("dst").alias("t")).distinct())
    pay = checkpointed(out_edges.select(F.col("src").alias("t"), F.col("dst").alias("address")).distinct())
    return spend, pay


def address_k_hop(in_edges: DataFrame, out_edges: DataFrame, seeds: DataFrame, max_hops: int = 3,
                  budget: int | None = None) -> DataFrame:
    """(seed, address, hops): every address reachable from a seed in 1..max_hops address hops,
    at its minimum distance; the seed itself is never listed. ``seeds`` has a ``seed`` column."""
    spend, pay = address_pairs(in_edges, out_edges)
    frontier = checkpointed(seeds.select("seed", F.col("seed").alias("address")).distinct())
    visited = frontier.withColumn("hops", F.lit(0))
    n = frontier.count()
    for h in range(1, max_hops + 1):
        if n == 0:
            break
        txs = frontier.join(spend, "address").select("seed", "t").distinct()
        nxt = (txs.join(pay, "t").select("seed", "address").distinct()
               .join(visited.select("seed", "address"), ["seed", "address"], "left_anti"))
        frontier = checkpointed(nxt)
        n = frontier.count()
        _check_budget(n, budget, "the hop frontier", h)
        # A union of checkpointed pieces: its lineage stays short without another checkpoint.
        visited = visited.unionByName(frontier.withColumn("hops", F.lit(h)))
    return visited.where(F.col("hops") > 0).select("seed", "address", F.col("hops").cast("int").alias("hops"))


def address_distance(in_edges: DataFrame, out_edges: DataFrame, pairs: DataFrame, max_hops: int = 3) -> DataFrame:
    """(src, dst, hops): minimum address hops, 0 when equal, null when not reached."""
    reach = address_k_hop(in_edges, out_edges, pairs.select(F.col("src").alias("seed")).distinct(), max_hops)
    r = reach.select(F.col("seed").alias("src"), F.col("address").alias("dst"), F.col("hops").alias("_h"))
    return (pairs.join(r, ["src", "dst"], "left")
            .select("src", "dst", F.when(F.col("src") == F.col("dst"), F.lit(0)).otherwise(F.col("_h")).cast("int").alias("hops")))


# ----------------------------------------------------------------------------- vertex-level paths


def step_edges(in_edges: DataFrame, out_edges: DataFrame) -> DataFrame:
    """All directed edges of both types as (u, v, rank, eid); eid is the edge identity."""
    i = in_edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "rank", F.lit("i").alias("_t"))
    o = out_edges.select(F.col("src").alias("u"), F.col("dst").alias("v"), "rank", F.lit("o").alias("_t"))
    e = i.unionByName(o).distinct()
    return e.select("u", "v", "rank", F.concat_ws("|", "_t", "u", "v", F.col("rank").cast("string")).alias("eid"))


def distances_to(targets: DataFrame, edges: DataFrame, max_steps: int, budget: int | None = None) -> DataFrame:
    """(target, x, d): shortest directed distance from vertex x to each target, d <= max_steps.

    Breadth-first search over reversed edges, one checkpointed frontier per step.
    """
    back = checkpointed(edges.select(F.col("v").alias("x0"), F.col("u").alias("x")).distinct())
    frontier = checkpointed(targets.select("target", F.col("target").alias("x0")).distinct())
    seen = frontier.select("target", F.col("x0").alias("x"), F.lit(0).alias("d"))
    n = frontier.count()
    for k in range(1, max_steps + 1):
        if n == 0:
            break
        nxt = (frontier.join(back, "x0").select("target", "x").distinct()
               .join(seen.select("target", "x"), ["target", "x"], "left_anti"))
        nxt = checkpointed(nxt)
        n = nxt.count()
        _check_budget(n, budget, "the distance frontier", k)
        seen = seen.unionByName(nxt.select("target", "x", F.lit(k).alias("d")))
        frontier = nxt.withColumnRenamed("x", "x0")
    return seen


def shortest_paths(in_edges: DataFrame, out_edges: DataFrame, pairs: DataFrame, max_steps: int = 6,
                   budget: int | None = None) -> DataFrame:
    """Every minimum-length directed path for each (src, dst) pair within ``max_steps`` edges
    (the zero-step path when src = dst).

    Distances to each target are computed first; paths are then grown from the source only
    along edges that keep the path on a shortest route (``steps so far + 1 + d(v) = L``), so no
    dead-end prefix is ever materialised. Parallel edges give separate paths (by rank).
    """
    edges = checkpointed(step_edges(in_edges, out_edges))
    dist = distances_to(pairs.select(F.col("dst").alias("target")), edges, max_steps, budget)
    lengths = pairs.join(dist.select(F.col("target").alias("dst"), F.col("x").alias("src"), F.col("d").alias("L")),
                         ["src", "dst"])
    # A pair of one address with itself is joined by the empty path (zero steps).
    trivial = lengths.where(F.col("L") == 0).select("src", "dst", F.lit(0).alias("steps"), F.array("src").alias("path"),
                                                    F.array().cast("array<bigint>").alias("ranks"))
    lengths = lengths.where(F.col("L") >= 1)
    paths = checkpointed(lengths.select("src", "dst", "L", F.col("src").alias("cur"), F.array("src").alias("path"),
                                        F.array().cast("array<bigint>").alias("ranks"), F.lit(0).alias("k")))
    done = None
    n = paths.count()
    dv = dist.select(F.col("target").alias("dst"), F.col("x").alias("v"), F.col("d").alias("dv"))
    for k in range(max_steps):
        if n == 0:
            break
        step = (paths.join(edges, F.col("cur") == F.col("u"))
                .join(dv, ["dst", "v"])
                .where(F.col("k") + 1 + F.col("dv") == F.col("L"))
                .select("src", "dst", "L", F.col("v").alias("cur"), F.concat("path", F.array("v")).alias("path"),
                        F.concat("ranks", F.array("rank")).alias("ranks"), (F.col("k") + 1).alias("k")))
        step = checkpointed(step)
        total, n = step.agg(F.count(F.lit(1)), F.count_if(F.col("k") < F.col("L"))).first()
        _check_budget(total, budget, "the shortest-path set", k + 1)
        fin = step.where(F.col("k") == F.col("L"))
        done = fin if done is None else done.unionByName(fin)
        paths = step.where(F.col("k") < F.col("L"))
    if done is None:
        return trivial.select("src", "dst", F.col("steps").cast("int").alias("steps"), "path", "ranks")
    return done.select("src", "dst", F.col("k").cast("int").alias("steps"), "path", "ranks").unionByName(
        trivial.select("src", "dst", F.col("steps").cast("int").alias("steps"), "path", "ranks"))


def find_paths(in_edges: DataFrame, out_edges: DataFrame, pairs: DataFrame, max_steps: int = 4,
               budget: int | None = 10_000_000) -> DataFrame:
    """Every walk from src to dst with 1..max_steps edges that never reuses an edge identity.

    Walks may pass through dst or revisit vertices. A walk is extended only when the target is
    still reachable within the remaining steps (distance-to-target pruning).
    """
    edges = checkpointed(step_edges(in_edges, out_edges))
    dist = distances_to(pairs.select(F.col("dst").alias("target")), edges, max_steps, budget)
    dv = dist.select(F.col("target").alias("dst"), F.col("x").alias("v"), F.col("d").alias("dv"))
    walks = checkpointed(pairs.select("src", "dst").distinct().select(
        "src", "dst", F.col("src").alias("cur"), F.array("src").alias("path"),
        F.array().cast("array<bigint>").alias("ranks"), F.array().cast("array<string>").alias("eids"), F.lit(0).alias("k")))
    n = walks.count()
    found = None
    for k in range(max_steps):
        if n == 0:
            break
        step = (walks.join(edges, F.col("cur") == F.col("u"))
                .where(~F.array_contains("eids", F.col("eid")))
                .join(dv, ["dst", "v"])
                .where(F.col("k") + 1 + F.col("dv") <= F.lit(max_steps))
                .select("src", "dst", F.col("v").alias("cur"), F.concat("path", F.array("v")).alias("path"),
                        F.concat("ranks", F.array("rank")).alias("ranks"), F.concat("eids", F.array("eid")).alias("eids"),
                        (F.col("k") + 1).alias("k")))
        walks = checkpointed(step)
        n = walks.count()
        _check_budget(n, budget, "the walk set", k + 1)
        hit = walks.where(F.col("cur") == F.col("dst"))
        found = hit if found is None else found.unionByName(hit)
    if found is None:
        return walks.limit(0).select("src", "dst", F.col("k").cast("int").alias("steps"), "path", "ranks")
    return found.select("src", "dst", F.col("k").cast("int").alias("steps"), "path", "ranks")


# ----------------------------------------------------------------------------- components


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(e: DataFrame) -> DataFrame:
    """For each node u with neighbourhood N(u): connect every larger neighbour to min(N(u) + u)."""
    d = _both_ways(e)
    m = d.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return d.join(m, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """For each node u: connect u and its smaller neighbours to the smallest of them."""
    d = _both_ways(e).where(F.col("b") < F.col("a"))
    m = d.groupBy("a").agg(F.min("b").alias("m"))
    links = d.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    own = m.select("a", F.col("m").alias("b"))
    return links.unionByName(own).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): component = smallest node id, by alternating large-star and small-star
    rounds (Kiveris et al., 2014) until the edge set stops changing. ``edges``: columns a, b."""
    e = checkpointed(edges.select("a", "b").where(F.col("a") != F.col("b")).distinct())
    changed = 1
    while changed:
        nxt = checkpointed(_small_star(_large_star(e)))
        # Both edge sets are distinct, so one full outer join tells whether they differ.
        changed = (nxt.withColumn("_n", F.lit(True)).join(e.withColumn("_o", F.lit(True)), ["a", "b"], "full")
                   .where(F.col("_n").isNull() | F.col("_o").isNull()).limit(1).count())
        e = nxt
    # Converged: every non-root node points at its component's smallest node.
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    lab = _both_ways(e).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    return (nodes.join(lab, "node", "left")
            .select("node", F.least(F.coalesce(F.col("m"), F.col("node")), F.col("node")).alias("component")))


def rank_within(df: DataFrame, part: str, order: list, k: int) -> DataFrame:
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
