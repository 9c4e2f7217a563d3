"""Pair counting: hand-derived cases, laws, hot-order blocks and the once-per-order option."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketpairs.operators import pairs
from basketpairs.operators.pairs import (
    baskets,
    order_lines,
    pair_counts,
    pair_occurrences,
    partition_by_order,
)

SCHEMA = "order_id bigint, product_id bigint"

GOLDEN = [
    ("interleaved orders", [(1, 10), (2, 30), (1, 20), (2, 20), (3, 40), (2, 10)],
     [(10, 20, 2), (10, 30, 1), (20, 30, 1)], [(10, 20, 2), (10, 30, 1), (20, 30, 1)]),
    ("repeated lines", [(1, 10), (1, 10), (1, 20), (1, 20), (1, 20)], [(10, 20, 6)], [(10, 20, 1)]),
    ("repeats across orders", [(1, 10), (1, 10), (1, 20), (2, 20), (2, 10)],
     [(10, 20, 3)], [(10, 20, 2)]),
    ("numeric order, zero, negatives", [(0, 10), (0, 9), (-1, 0), (-1, -5)],
     [(9, 10, 1), (-5, 0, 1)], [(9, 10, 1), (-5, 0, 1)]),
    ("no pairs", [(1, 10), (2, 20), (2, 20)], [], []),
    ("32-bit bounds", [(1, 2147483647), (1, -2147483648)],
     [(-2147483648, 2147483647, 1)], [(-2147483648, 2147483647, 1)]),
    ("64-bit ids", [(2**40, 2**50), (2**40, -(2**50))], [(-(2**50), 2**50, 1)], [(-(2**50), 2**50, 1)]),
    ("null ids", [(None, 1), (None, 2), (1, None), (1, 3)], [], []),
    ("empty", [], [], []),
]


def brute_force(rows, distinct=False):
    orders: dict = {}
    for o, p in rows:
        if o is None or p is None:
            continue
        orders.setdefault(o, []).append(p)
    out: Counter = Counter()
    for products in orders.values():
        items = sorted(set(products)) if distinct else products
        for a, b in combinations(items, 2):
            if a != b:
                out[(min(a, b), max(a, b))] += 1
    return sorted((a, b, c) for (a, b), c in out.items())


def counts_of(spark, rows, **kw):
    lines = order_lines(spark.createDataFrame(rows, SCHEMA))
    return sorted(tuple(r) for r in pair_counts(lines, **kw).collect())


@pytest.mark.parametrize("name,rows,bag,once", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden_cases(spark, name, rows, bag, once):
    assert counts_of(spark, rows) == sorted(bag)
    assert counts_of(spark, rows, distinct=True) == sorted(once)


@pytest.mark.parametrize("hot_lines", [1, 2, 3, 1024])
def test_hot_order_blocks_match_plain_counting(spark, hot_lines):
    # Two wide orders with repeats plus small ones, counted with and without blocks.
    rows = [(1, p % 37) for p in range(120)] + [(2, p) for p in range(50)] * 2
    rows += [(3, 5), (3, 6), (4, 7)]
    assert counts_of(spark, rows, hot_lines=hot_lines) == brute_force(rows)
    assert counts_of(spark, rows, hot_lines=hot_lines, distinct=True) == brute_force(rows, True)


def test_wide_basket_in_blocks(spark):
    rows = [(1, p) for p in range(2000)]
    lines = order_lines(spark.createDataFrame(rows, SCHEMA))
    counts = pair_counts(lines, hot_lines=256)
    summary = counts.selectExpr("count(*)", "sum(pair_count)", "max(pair_count)").first()
    assert tuple(summary) == (1_999_000, 1_999_000, 1)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(-3, 8)), max_size=40),
       st.sampled_from([2, 3, 1024]))
def test_matches_brute_force(spark, rows, hot_lines):
    assert counts_of(spark, rows, hot_lines=hot_lines) == brute_force(rows)
    assert counts_of(spark, rows, hot_lines=hot_lines, distinct=True) == brute_force(rows, True)


def test_laws_on_table(spark, data_dir):
    lines = order_lines(spark.read.parquet(f"{data_dir}/sf0.001/order_products.parquet"))
    counts = pair_counts(lines)
    total = counts.groupBy().sum("pair_count").first()[0]
    per = lines.groupBy("order_id", "product_id").count()
    expected = per.groupBy("order_id").agg({"count": "sum"}).withColumnRenamed("sum(count)", "k") \
        .join(per.selectExpr("order_id", "count * count AS sq").groupBy("order_id").sum("sq"), "order_id") \
        .selectExpr("sum((k * k - `sum(sq)`) / 2)").first()[0]
    assert total == expected
    # Counts over two disjoint sets of orders add up.
    a = pair_counts(lines.where("order_id % 2 = 0"))
    b = pair_counts(lines.where("order_id % 2 = 1"))
    added = a.unionByName(b).groupBy("product_a", "product_b").sum("pair_count")
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, counts.collect()))


def test_row_order_and_partitioning_do_not_matter(spark, data_dir):
    lines = order_lines(spark.read.parquet(f"{data_dir}/sf0.001/order_products.parquet"))
    base = sorted(map(tuple, pair_counts(lines).collect()))
    for n in (9, 18, 27, 36):
        shuffled = lines.repartition(n).orderBy("product_id")
        assert sorted(map(tuple, pair_counts(shuffled).collect())) == base


def test_occurrences_are_a_bag(spark):
    rows = [(1, 10), (1, 10), (1, 20), (1, 20), (1, 20), (2, 5), (2, 6)]
    for hot in (2, 1024):
        got = pair_occurrences(order_lines(spark.createDataFrame(rows, SCHEMA)), hot_lines=hot)
        assert Counter(map(tuple, got.collect())) == Counter({(1, 10, 20): 6, (2, 5, 6): 1})


def test_baskets_keep_repeats_sorted(spark):
    rows = [(1, 30), (1, 10), (1, 30), (2, 5)]
    got = {r.order_id: (r.products, r.n_lines, r.n_products)
           for r in baskets(order_lines(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert got == {1: ([10, 30, 30], 3, 2), 2: ([5], 1, 1)}


def test_partition_by_order_places_orders_together(spark):
    rows = [(o, p) for o in range(30) for p in range(3)] + [(None, 1), (None, 2)]
    placed = partition_by_order(spark.createDataFrame(rows, SCHEMA), 9)
    assert placed.rdd.getNumPartitions() == 9
    tagged = placed.selectExpr("order_id", "spark_partition_id() AS pid").collect()
    where: dict = {}
    for r in tagged:
        where.setdefault(r.order_id, set()).add(r.pid)
    # Every non-NULL order sits in one partition; orderless lines are spread.
    assert all(len(v) == 1 for k, v in where.items() if k is not None)
    assert len(tagged) == len(rows)


def test_salted_tagging_when_hot_list_is_too_large(spark):
    rows = [(1, p % 37) for p in range(120)] + [(2, p) for p in range(50)] * 2 + [(3, 5), (3, 6)]
    for distinct in (False, True):
        got = counts_of(spark, rows, hot_lines=3, max_broadcast_hot_orders=0, distinct=distinct)
        assert got == brute_force(rows, distinct)


def test_order_attributes_with_hot_orders(spark):
    # Order 1 is hot; order 4 has no attribute row and must not count.
    rows = [(1, p % 11) for p in range(40)] + [(2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2)]
    lines = order_lines(spark.createDataFrame(rows, SCHEMA))
    months = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "order_id bigint, month string")
    got = sorted(tuple(r) for r in pair_counts(lines, orders=months, carry=["month"],
                                                hot_lines=5).collect())
    expected = sorted([("a",) + t for t in brute_force([r for r in rows if r[0] in (1, 2)])]
                      + [("b",) + t for t in brute_force([r for r in rows if r[0] == 3])])
    assert got == expected


def test_more_pairs_are_generated_in_more_partitions(spark, monkeypatch):
    lines = spark.range(40 * 30).selectExpr("id % 40 AS order_id", "id AS product_id").unionAll(
        spark.range(70).selectExpr("99L AS order_id", "id AS product_id")).coalesce(1)
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 200)
    weights = pairs.pair_weights(lines, hot_lines=50)
    # 17,400 pairs of ordinary orders, and 2,415 of one that is split up.
    assert weights.rdd.getNumPartitions() >= 17_400 // 200 + 2_415 // 200
    assert weights.count() == 17_400 + 2_415


def test_more_pairs_are_summed_in_more_partitions(spark, monkeypatch):
    rows = [(o, p % 17) for o in range(60) for p in range(o, o + 12)] + [(99, p % 40) for p in range(90)]
    lines = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 200)
    counts = pair_counts(lines, hot_lines=50)
    # 3,960 pairs of ordinary orders, and 4,005 of one that is split up.
    assert counts.rdd.getNumPartitions() >= (3_960 + 4_005) // 200
    assert sorted(tuple(r) for r in counts.collect()) == sorted(brute_force(rows))


def test_a_pair_carries_the_later_value_of_its_lines(spark):
    rows = [(1, p, day) for p, day in [(1, 5), (1, 7), (2, 6), (3, None), (4, None)] + [(p, p) for p in range(10, 40)]]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint, day int")
    want = Counter((min(a[1], b[1]), max(a[1], b[1]), max((d for d in (a[2], b[2]) if d), default=None))
                   for a, b in combinations(rows, 2) if a[1] != b[1])
    for hot_lines in (1024, 8):  # in one piece, and in blocks
        found = pairs.pair_weights(lines, latest="day", hot_lines=hot_lines).groupBy(
            "product_a", "product_b", "day").agg({"weight": "sum"}).collect()
        assert {tuple(r)[:3]: r[3] for r in found} == want
