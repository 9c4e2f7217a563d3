"""Graph measures of the bought-together graph.

Nodes are products, edges are pairs with their counts.  The algorithms are
iterative DataFrame jobs: each round is a join of the edge list with the
current node values and a partially aggregated group-by on the receiving
node, so a product adjacent to everything (a staple) is combined map-side.
The node table (one row per product) is broadcast when its size allows.
The node table is cut from its lineage with ``checkpoint()`` into the
session's checkpoint folder (every round, or every few PageRank rounds), so a
lost executor replays at most those rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from basketpairs.operators.pairs import PRODUCT, both_ways
from basketpairs.session import stored


def edges_of(counts: DataFrame, min_count: int = 1) -> DataFrame:
    """Undirected edges ``(product_a, product_b, weight)`` with ``pair_count >= min_count``."""
    return counts.where(F.col("pair_count") >= min_count).select(
        "product_a", "product_b", F.col("pair_count").cast("double").alias("weight"))


def directed(edges: DataFrame) -> DataFrame:
    """Both directions of every edge: ``(src, dst, weight)``."""
    return both_ways(edges, "src", "dst", "weight")


def mutual_top_neighbors(scored: DataFrame, score: str, k: int = 10) -> DataFrame:
    """Edges ``(product_a, product_b, weight)`` kept when each product is in the other's top ``k``.

    ``scored`` holds one row per pair with a ``score`` column (for example
    lift).  The per-product top-k is a window rank limited to ``k`` (planned
    as a per-task group limit), so a hub keeps only ``k`` partners.
    """
    sides = both_ways(scored.select("product_a", "product_b", F.col(score).alias("w")), "p", "q", "w")
    rank = F.row_number().over(Window.partitionBy("p").orderBy(F.col("w").desc(), F.col("q")))
    top = sides.withColumn("_r", rank).where(F.col("_r") <= k).select("p", "q", "w")
    back = top.select(F.col("q").alias("p"), F.col("p").alias("q"))
    return (top.join(back, ["p", "q"], "left_semi").where(F.col("p") < F.col("q"))
            .select(F.col("p").alias("product_a"), F.col("q").alias("product_b"),
                    F.col("w").cast("double").alias("weight")))


def component_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the undirected links ``(a, b)``.

    ``root`` is the smallest node reachable.  Alternating stars: each round
    first ties every node's larger neighbours, then its smaller ones, to the
    smallest neighbour, so even a long path folds up in a logarithmic number
    of rounds.  Runs until a round changes nothing.  Every round is a stored
    table; minima are combined before the shuffle, so a hub costs little.
    Links with a NULL end or from a node to itself are ignored.
    """
    ends = links.toDF("a", "b").where("a != b")
    edges = stored(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                   .distinct(), "links")
    before = None
    while True:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            edges.select("lo", "hi"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m"))
        upper = both.where("v > u").join(lowest, "u").select(
            F.col("v").alias("hi"), F.least("u", "m").alias("lo")).distinct()
        lowest = upper.groupBy("hi").agg(F.min("lo").alias("m"))
        lower = upper.join(lowest, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(lower.unionAll(lowest.select("hi", F.col("m").alias("lo"))).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(hi, lo))")).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root")).unionAll(
        edges.select("lo", "lo").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(product_id, component_id, component_size)``; the id is the smallest product reachable."""
    roots = component_roots(edges.select("product_a", "product_b"))
    sizes = roots.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    return roots.join(sizes, "root").select(
        F.col("node").alias(PRODUCT), F.col("root").alias("component_id"), "component_size")


#: PageRank rounds between a checkpoint and convergence test.
CHECK_EVERY = 5


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-6,
             max_rounds: int = 200) -> DataFrame:
    """Weighted PageRank ``(product_id, rank)`` on the undirected graph, ranks summing to 1.

    ``r(v) = (1-d)/V + d * sum_u r(u) w(u,v) / W(u)``.  Iterates until the
    largest change of a rank is below ``tol`` times the mean rank ``1/V``;
    since every rank is at least ``(1-d)/V`` and the remaining error is at
    most ``d/(1-d)`` times the last change, ``tol=1e-6`` keeps every rank
    well within 1e-4 of the fixed point.  Starts from the weighted degree
    share, the stationary point of the walk without teleports.
    """
    arcs = directed(edges)
    out_w = arcs.groupBy("src").agg(F.sum("weight").alias("_w"))
    # Transition weight of every arc, computed once.
    arcs = (arcs.join(broadcast_if_small(out_w), "src")
            .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))).persist()
    n = out_w.count()
    small = n <= MAX_BROADCAST_ROWS
    total_w = out_w.agg(F.sum("_w")).first()[0]
    ranks = out_w.select(F.col("src").alias(PRODUCT), (F.col("_w") / total_w).alias("rank"))
    ranks = ranks.checkpoint()
    base = (1.0 - damping) / n
    for i in range(1, max_rounds + 1):
        sources = ranks.withColumnRenamed(PRODUCT, "src")
        # Every node has an edge, so every node receives a contribution and
        # the new table refers to the old one only once: the plan grows by
        # one join per round until the next checkpoint.
        new = (arcs.join(F.broadcast(sources) if small else sources, "src")
               .groupBy(F.col("dst").alias(PRODUCT))
               .agg((F.lit(base) + damping * F.sum(F.col("p") * F.col("rank"))).alias("rank")))
        if i % CHECK_EVERY:
            ranks = new
            continue
        new = new.checkpoint()
        delta = (new.join(ranks.withColumnRenamed("rank", "_old"), PRODUCT)
                 .agg(F.max(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        ranks = new
        if delta is None or delta < tol / n:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    arcs.unpersist()
    return ranks.select(PRODUCT, F.col("rank").cast("double"))


#: Edges that are searched for triangles together, at most about, and paths looked at in one go.
EDGES_AT_ONCE, PATHS_AT_ONCE = 1_500_000, 2_000_000


def _closed_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Triangles ``u -> v -> w`` with ``u -> w`` of one group; ``side`` says which of the three an edge can be."""
    edges = pa.Table.from_batches(batches)
    side = edges.column("side").to_numpy()
    nodes, ends = np.unique(np.concatenate([edges.column(c).to_numpy() for c in ("u", "v")]), return_inverse=True)
    src, dst = ends[:len(side)], ends[len(side):]
    first, second, across = (np.flatnonzero(side == n) for n in range(3))
    second = second[np.argsort(src[second], kind="stable")]
    begin = np.searchsorted(src[second], dst[first])
    steps = np.searchsorted(src[second], dst[first], "right") - begin
    known = np.append(np.sort(src[across] * len(nodes) + dst[across]), -1)
    upto = np.concatenate(([0], np.cumsum(steps)))
    at = 0
    while at < len(first):
        end = max(at + 1, int(np.searchsorted(upto, upto[at] + PATHS_AT_ONCE, "right")) - 1)
        n = steps[at:end]
        u, v = (np.repeat(x[first[at:end]], n) for x in (src, dst))
        w = dst[second[np.repeat(begin[at:end] - upto[at:end] + upto[at], n) + np.arange(n.sum())]]
        key = u * len(nodes) + w
        found = known[np.searchsorted(known[:-1], key)] == key
        u, v, w = nodes[u[found]], nodes[v[found]], nodes[w[found]]
        yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(np.minimum(v, w)), pa.array(np.maximum(v, w))], ["u", "v1", "v2"])
        at = end


def triangle_list(edges: DataFrame) -> DataFrame:
    """Every triangle of the edges once, as its three corners ``(u, v1, v2)`` with ``v1 < v2``.

    Degree ordering: each edge points from the endpoint of lower (degree, id) to
    the higher one, so a node's out-list holds at most about sqrt(2E) nodes even
    when it is adjacent to everything.

    There are far more paths of two edges than edges, so paths are never moved.
    Nodes are dealt into parts, and for every three parts the edges between them
    meet in one group, where the paths are made and closed.
    """
    degree = both_ways(edges, "src", "dst").groupBy(F.col("src").alias(PRODUCT)).agg(F.count(F.lit(1)).alias("degree"))
    deg = broadcast_if_small(degree)
    ranked = (edges.select("product_a", "product_b")
              .join(deg.select(F.col(PRODUCT).alias("product_a"), F.col("degree").alias("_da")),
                    "product_a")
              .join(deg.select(F.col(PRODUCT).alias("product_b"), F.col("degree").alias("_db")),
                    "product_b"))
    a_first = F.struct("_da", "product_a") < F.struct("_db", "product_b")
    out = ranked.select(
        F.when(a_first, F.col("product_a")).otherwise(F.col("product_b")).alias("u"),
        F.when(a_first, F.col("product_b")).otherwise(F.col("product_a")).alias("v"),
    )
    # At least two parts, so that small graphs are searched in parallel too.
    parts = max(2, math.ceil(math.sqrt(3 * edges.count() / EDGES_AT_ONCE)))
    pu, pv = (F.pmod(F.xxhash64(c), F.lit(parts)) for c in ("u", "v"))

    def group(side: int, i: Column, j: Column, k: Column) -> Column:
        return F.struct(F.lit(side).alias("side"), ((i * parts + j) * parts + k).alias("part"))

    places = F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda x: F.array(
        group(0, pu, pv, x), group(1, x, pu, pv), group(2, pu, x, pv)))
    return out.select("u", "v", F.explode(F.flatten(places)).alias("g")).select("u", "v", "g.*").groupBy("part").applyInArrow(
        _closed_paths, "u bigint, v1 bigint, v2 bigint")


def triangles(edges: DataFrame) -> DataFrame:
    """``(product_id, degree, triangles)`` for every product with an edge."""
    degree = both_ways(edges, "src", "dst").groupBy(F.col("src").alias(PRODUCT)).agg(F.count(F.lit(1)).alias("degree"))
    corners = triangle_list(edges).select(F.explode(F.array("u", "v1", "v2")).alias(PRODUCT))
    per_node = corners.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("triangles"))
    return degree.join(per_node, PRODUCT, "left").select(
        PRODUCT, F.col("degree").cast("bigint"),
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"))


def backed_edges(edges: DataFrame, min_common: int) -> DataFrame:
    """The largest set of ``edges`` in which every edge's ends have ``min_common`` common neighbours.

    Edges ``(product_a, product_b)`` with ``product_a < product_b``.  Triangles are
    listed once.  Each round drops the edges in too few of them, and with them the
    triangles that lost an edge, until none does.

    The list of triangles is far larger than the edges, so it is neither moved nor
    stored in each round, but filtered by the edges dropped so far.  Once half of it
    is gone the rest is stored, so all lists together take at most twice the first.
    """
    kept = edges.select("product_a", "product_b")
    if min_common <= 0:
        return kept
    corners = F.array_sort(F.array("u", "v1", "v2"))
    listed = stored(triangle_list(kept).select(corners.alias("c")).selectExpr("c[0] AS x", "c[1] AS y", "c[2] AS z"), "triangles")
    left, sides, dropped = listed, (("x", "y"), ("x", "z"), ("y", "z")), None
    n_listed = listed.count()
    while True:
        ends = F.explode(F.array(*(F.struct(F.col(a).alias("product_a"), F.col(b).alias("product_b")) for a, b in sides)))
        backing = stored(left.select(ends.alias("s")).groupBy("s.product_a", "s.product_b").agg(
            F.count(F.lit(1)).alias("common")), "backing")
        weak = backing.where(F.col("common") < min_common).select("product_a", "product_b")
        if weak.isEmpty():
            return backing.select("product_a", "product_b")
        n_left = backing.agg(F.sum("common")).first()[0] // 3
        if n_left <= n_listed / 2:
            listed, n_listed, dropped = stored(left, "triangles"), n_left, None
        dropped = weak if dropped is None else dropped.unionAll(weak)
        gone, left = broadcast_if_small(dropped), listed
        for a, b in sides:
            left = left.join(gone.toDF(a, b), [a, b], "left_anti")
        left = left.select("x", "y", "z")


def label_propagation(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Communities by weighted label propagation: ``(product_id, community_id, community_size)``.

    Every round each product adopts the label carrying the largest total
    weight among its neighbours and itself (ties to the smaller label).  The
    product's own label votes with the weight of its strongest edge, which
    stops two products from swapping labels forever.  Runs a fixed number
    of rounds or until no label changes.
    """
    arcs = directed(edges).persist()
    own = arcs.groupBy(F.col("src").alias(PRODUCT)).agg(F.max("weight").alias("_self")).checkpoint()
    labels = own.select(PRODUCT, F.col(PRODUCT).alias("label"), "_self").checkpoint()
    for i in range(1, rounds + 1):
        received = (arcs.join(broadcast_if_small(labels.select(F.col(PRODUCT).alias("src"), "label")),
                              "src")
                    .select(F.col("dst").alias(PRODUCT), "label", "weight"))
        kept = labels.select(PRODUCT, "label", F.col("_self").alias("weight"))
        votes = (received.unionByName(kept)
                 .groupBy(PRODUCT, "label")
                 .agg(F.sum("weight").alias("_w")))
        best = votes.groupBy(PRODUCT).agg(
            F.max(F.struct("_w", (-F.col("label")).alias("_neg"))).alias("_b"))
        updated = labels.join(best, PRODUCT, "left").select(
            PRODUCT,
            F.coalesce(-F.col("_b._neg"), F.col("label")).alias("label"),
            "_self", F.col("label").alias("_old"))
        updated = updated.checkpoint()
        changed = updated.where(F.col("label") != F.col("_old")).limit(1).count()
        labels = updated.drop("_old")
        if changed == 0:
            break
    arcs.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("community_size"))
    return labels.drop("_self").join(sizes, "label").select(
        PRODUCT, F.col("label").alias("community_id"), F.col("community_size").cast("bigint"))
