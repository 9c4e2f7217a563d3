"""Bundles, follow-ups, restatements, backtests, chance and dense groups, against SQL or brute force."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from basketpairs.operators import bundles, graph, substitutes

LINES = "order_id bigint, product_id bigint"


def made_up_baskets(seed, orders=120, products=14):
    """Made-up order lines of uneven popularity, some of them repeated."""
    rng = np.random.default_rng(seed)
    weights = 1 / np.arange(1, products + 1)
    return [(order, int(p)) for order in range(orders)
            for p in rng.choice(products, rng.integers(1, 7), p=weights / weights.sum())]


def orders_of_pairs(lines):
    baskets, found = defaultdict(set), defaultdict(set)
    for order, product in lines:
        baskets[order].add(product)
    for order, basket in baskets.items():
        for pair in combinations(sorted(basket), 2):
            found[pair].add(order)
    return baskets, found


@pytest.mark.parametrize("followed", [3, 100_000])
def test_bundles_equal_the_greedy_choice(spark, followed):
    lines = made_up_baskets(1)
    _, found = orders_of_pairs(lines)
    expected, suited = [], set()
    while pairs := {p: len(orders - suited) for p, orders in found.items() if orders - suited}:
        best = min(pairs, key=lambda p: (-pairs[p], p))
        suited |= found[best]
        expected.append((len(expected) + 1, *best, pairs[best], len(suited)))
    got = bundles.select_bundles(spark.createDataFrame(lines, LINES), rounds=8, followed_pairs=followed)
    assert list(map(tuple, got.collect())) == expected[:8]


def test_substitutes_do_not_depend_on_how_an_aisle_is_cut(spark):
    rng = np.random.default_rng(6)
    lines = spark.createDataFrame([(o, int(p)) for o in range(400) for p in rng.choice(24, 6, replace=False)], LINES)
    catalog = spark.createDataFrame([(p, f" Aisle {p % 2}", p % 5 > 0) for p in range(24)],
                                    "product_id bigint, aisle string, is_active boolean")
    whole, parts = (set(map(tuple, substitutes.product_substitutes(lines, catalog, block_products=n).collect())) for n in (100, 3))
    assert len({r[0] for r in whole}) == 24 and parts == whole


@pytest.mark.parametrize("min_common", [0, 1, 2, 3])
def test_backed_edges_match_repeated_removal(spark, min_common):
    rng = np.random.default_rng(4)
    edges = {(int(a), int(b)) for a, b in rng.integers(0, 16, (75, 2)) if a < b}
    kept, before = set(edges), None
    while kept != before:
        before = set(kept)
        near = defaultdict(set)
        for a, b in kept:
            near[a].add(b)
            near[b].add(a)
        kept = {(a, b) for a, b in kept if len(near[a] & near[b]) >= min_common}
    got = graph.backed_edges(spark.createDataFrame(sorted(edges), "product_a bigint, product_b bigint"), min_common)
    assert set(map(tuple, got.collect())) == kept
