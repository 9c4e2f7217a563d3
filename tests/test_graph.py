"""Graph measures against brute force on small made-up graphs."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from basketpairs.operators import graph

EDGES = [(1, 2, 5.0), (2, 3, 1.0), (1, 3, 2.0), (3, 4, 7.0), (5, 6, 1.0), (7, 8, 3.0),
         (7, 9, 1.0), (8, 9, 2.0), (9, 10, 4.0), (2, 4, 1.0)]


def edges_df(spark):
    return spark.createDataFrame(EDGES, "product_a bigint, product_b bigint, weight double")


def test_components(spark):
    got = {r.product_id: (r.component_id, r.component_size)
           for r in graph.connected_components(edges_df(spark)).collect()}
    assert got == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4), 5: (5, 2), 6: (5, 2),
                   7: (7, 4), 8: (7, 4), 9: (7, 4), 10: (7, 4)}


def test_components_of_a_long_path(spark):
    n = 700
    path = spark.range(n - 1).selectExpr("id * 7919 % 700 AS product_a", "(id + 1) * 7919 % 700 AS product_b",
                                         "1D AS weight")
    got = graph.connected_components(path).collect()
    assert len(got) == n
    assert {(r.component_id, r.component_size) for r in got} == {(0, n)}


def test_component_roots_of_nothing(spark):
    assert graph.component_roots(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_triangles(spark):
    adj = {}
    for a, b, _ in EDGES:
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    expected = {v: (len(n), sum(1 for x, y in combinations(sorted(n), 2) if y in adj[x]))
                for v, n in adj.items()}
    got = {r.product_id: (r.degree, r.triangles) for r in graph.triangles(edges_df(spark)).collect()}
    assert got == expected


def test_pagerank_fixed_point(spark):
    nodes = sorted({a for a, _, _ in EDGES} | {b for _, b, _ in EDGES})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for a, b, c in EDGES:
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    p = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(2000):
        r = 0.15 / len(nodes) + 0.85 * p.T @ r
    got = {row.product_id: row.rank for row in graph.pagerank(edges_df(spark)).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[idx[n]]) <= 1e-4 * r[idx[n]]


def test_label_propagation_separates_components(spark):
    got = {r.product_id: r.community_id for r in graph.label_propagation(edges_df(spark)).collect()}
    assert got[5] == got[6]
    assert got[5] != got[1] and got[5] != got[7]


def test_mutual_top_neighbors_keep_k_per_product(spark):
    scored = spark.createDataFrame([(1, 2, 3.0), (1, 3, 2.0), (1, 4, 1.0), (2, 3, 0.5)],
                                   "product_a bigint, product_b bigint, lift double")
    got = sorted((r.product_a, r.product_b) for r in
                 graph.mutual_top_neighbors(scored, "lift", 1).collect())
    assert got == [(1, 2)]


def test_triangles_found_in_small_groups(spark, monkeypatch):
    monkeypatch.setattr(graph, "EDGES_AT_ONCE", 30)
    monkeypatch.setattr(graph, "PATHS_AT_ONCE", 7)
    # Node 0 is joined to all others.
    pairs = {(a, b) for a in range(25) for b in range(a + 1, 25) if a == 0 or (a * b) % 3 == 1}
    edges = spark.createDataFrame(sorted(pairs), "product_a bigint, product_b bigint")
    expected = sorted((a, b, c) for a, b in pairs for c in range(b + 1, 25) if {(a, c), (b, c)} <= pairs)
    assert sorted(tuple(sorted(t)) for t in graph.triangle_list(edges).collect()) == expected


def test_slow_removal_does_not_store_the_triangles_again_and_again(spark, monkeypatch):
    stored, rows = graph.stored, []

    def counted(df, name, *rest):
        table = stored(df, name, *rest)
        if name == "triangles":
            rows.append(table.count())
        return table

    monkeypatch.setattr(graph, "stored", counted)
    # Every edge of this closed surface has two triangles, so one hole undoes it ring by ring.
    m = 6
    near = {tuple(sorted((i * m + j, (i + a) % m * m + (j + b) % m)))
            for i in range(m) for j in range(m) for a, b in ((0, 1), (1, 0), (1, 1))}
    edges = spark.createDataFrame(sorted(near - {(0, 1)}), "product_a bigint, product_b bigint")
    assert graph.backed_edges(edges, 2).isEmpty()
    assert sum(rows) <= 2 * rows[0]
