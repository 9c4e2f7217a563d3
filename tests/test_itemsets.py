"""Frequent sets and rules against brute-force enumeration."""

from __future__ import annotations

from itertools import combinations

from basketpairs.operators import itemsets
from basketpairs.operators.pairs import order_lines

# Made-up baskets; order 9 repeats a product, which must not count twice.
BASKETS = {1: [1, 2, 3], 2: [1, 2], 3: [1, 2, 3, 4], 4: [2, 3], 5: [1, 3], 6: [1, 2, 3],
           7: [4], 8: [1, 2, 4], 9: [2, 2, 3]}


def lines_of(spark):
    rows = [(o, p) for o, ps in BASKETS.items() for p in ps]
    return order_lines(spark.createDataFrame(rows, "order_id bigint, product_id bigint"))


def brute(min_orders):
    sets = [frozenset(v) for v in BASKETS.values()]
    items = sorted(set().union(*sets))
    found = {}
    for k in range(1, len(items) + 1):
        for c in combinations(items, k):
            n = sum(1 for s in sets if set(c) <= s)
            if n >= min_orders:
                found[c] = n
    return found


def test_frequent_sets(spark):
    got = {tuple(r.items): r.order_count
           for r in itemsets.frequent_product_sets(lines_of(spark), min_orders=3).collect()}
    assert got == {k: v for k, v in brute(3).items() if len(k) >= 2}


def test_default_threshold_is_one_percent_rounded_up():
    assert itemsets.default_min_orders(16600) == 166
    assert itemsets.default_min_orders(16601) == 167
    assert itemsets.default_min_orders(5) == 1


def test_rules(spark):
    found = brute(3)
    n = len(BASKETS)
    expected = {}
    for s, c in found.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = c / found[x]
            if conf >= 0.3:
                expected[(x, y)] = (c, conf, conf * n / found[(y,)])
    got = {(tuple(r.antecedent), r.consequent): (r.support_orders, r.confidence, r.lift)
           for r in itemsets.association_rules(lines_of(spark), min_orders=3).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][0] == v[0]
        assert abs(got[k][1] - v[1]) < 1e-12 and abs(got[k][2] - v[2]) < 1e-12
