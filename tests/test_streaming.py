"""The feed job: exactly-once ingest, pair counts and reports across restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from basketpairs.streaming import changes, store, suggestions

SCHEMA = ("event_id bigint, order_id bigint, product_id bigint, quantity int, "
          "event_time timestamp, arrival_time timestamp")


def t(minute, day=2):
    return dt.datetime(2026, 3, day, 10) + dt.timedelta(minutes=minute)


def made_up_events():
    # A made-up feed: redeliveries, a null product, a late event, a 1970 clock.
    return [
        (1, 100, 10, 1, t(0), t(1)),
        (2, 100, 20, 2, t(1), t(2)),
        (2, 100, 20, 2, t(1), t(50)),
        (3, 100, 20, 1, t(2), t(3)),
        (4, 200, 10, 1, t(5), t(6)),
        (5, 200, None, 1, t(6), t(7)),
        (6, 200, 30, 48, t(7, day=1), t(20)),
        (7, 300, 30, 1, dt.datetime(1970, 1, 1, 0, 0, 5), t(30)),
        (8, 300, 10, 1, t(31), t(32)),
        (8, 300, 10, 1, t(31), t(33)),
    ]


def publish(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def brute_pairs(rows):
    seen = {}
    for e in rows:
        seen.setdefault(e[0], e)
    orders = {}
    for e in seen.values():
        if e[2] is not None:
            orders.setdefault(e[1], []).append(e[2])
    out = Counter()
    for products in orders.values():
        for a, b in combinations(products, 2):
            if a != b:
                out[(min(a, b), max(a, b))] += 1
    return sorted((a, b, c) for (a, b), c in out.items())


def test_suggestions_are_withdrawn_and_survive_a_restart(spark, tmp_path):
    # Made-up past orders: 10 goes with 20 (always), 30 and 40.
    past = [(i, p) for i in range(20) for p in (10, 20)] + [(i, 30) for i in range(12)] + [(i, 40) for i in range(9)]
    lines = spark.createDataFrame(past, "order_id bigint, product_id bigint")
    known = suggestions.companions(lines, min_orders=9).collect()
    assert [(r.suggested_id, r.score) for r in sorted(known) if r.product_id == 10] == [(20, 1.0), (30, 0.6), (40, 0.45)]
    feed_dir, root = str(tmp_path / "feed"), str(tmp_path / "suggestions")

    def proposed():
        rows = suggestions.current_suggestions(spark, root).collect()
        return sorted((r.order_id, r["rank"], r.suggested_id) for r in rows)

    suggestions.companions(lines, min_orders=9).write.parquet(f"{root}/companions")
    publish(spark, [(1, 100, 10, 1, t(0), t(1)), (2, 200, 99, 1, t(0), t(1))], feed_dir)
    suggestions.run_suggestions(spark, feed_dir, root, lines)
    assert proposed() == [(100, 1, 20), (100, 2, 30), (100, 3, 40)]
    publish(spark, [(3, 100, 20, 1, t(2), t(3)), (1, 100, 10, 1, t(0), t(4))], feed_dir)
    suggestions.run_suggestions(spark, feed_dir, root, lines)
    assert proposed() == [(100, 1, 30), (100, 2, 40)]
    publish(spark, [(4, 100, 30, 1, t(2), t(5)), (5, 100, 40, 1, t(2), t(5))], feed_dir)
    suggestions.run_suggestions(spark, feed_dir, root, lines)
    assert proposed() == []


def test_changes_add_up_to_the_pair_counts(spark, tmp_path):
    rows = made_up_events() + [(9, 100, 30, 1, t(3), t(3, day=4)), (10, 100, 10, 1, t(3), t(4, day=4)), (11, 100, 40, 1, t(3), t(4, day=5))]
    feed_dir, root = str(tmp_path / "feed"), str(tmp_path / "changes")
    publish(spark, rows[:4], feed_dir)
    changes.run_changes(spark, feed_dir, root)
    publish(spark, rows[4:], feed_dir)
    changes.run_changes(spark, feed_dir, root)
    total, by_day = Counter(), Counter()
    for r in changes.published_changes(spark, root).collect():
        total[r.product_a, r.product_b] += r.added
        by_day[r.arrival_date.day] += r.added
    assert sorted((a, b, n) for (a, b), n in total.items()) == brute_pairs(rows)
    assert sorted(by_day) == [2, 4, 5] and by_day[5] == 5


def test_a_batch_reads_only_its_own_buckets(spark, tmp_path):
    path = str(tmp_path / "events")
    store.write_batch(spark.range(1000).withColumnRenamed("id", "order_id"), path, "order_id", 0)
    keys = spark.createDataFrame([(5,), (7,)], "order_id bigint")
    found = store.read_keys(spark, path, "order_id", keys, 1)
    assert sorted(r[0] for r in found.collect()) == [5, 7]
    # The scan lists the partitions it has left after pruning.
    scan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in scan and "bucket#" in scan.split("PartitionFilters")[1].split("]")[0]


def test_an_order_that_grows_over_many_days_is_paired_once(spark):
    # One made-up order that gets an event each day, and one stored from before.
    fresh = spark.createDataFrame([(i, 1, i, 1, t(0), t(0, day=1 + i)) for i in range(1, 21)], SCHEMA).withColumnRenamed(
        "arrival_time", "first_arrival")
    old = spark.createDataFrame([(99, 1, 99, 1, t(0), t(0)), (98, 1, 98, 1, t(0), t(0))], SCHEMA).withColumnRenamed(
        "arrival_time", "first_arrival")
    weights = changes.day_pairs(fresh, old)
    assert weights.count() == 22 * 21 // 2 - 1
    added = {tuple(r) for r in changes.added_pairs(fresh, old).collect()}
    products = [*range(1, 21), 98, 99]
    assert added == {(t(0, day=1 + max(x for x in pair if x < 98)).date(), *pair, 1)
                     for pair in combinations(products, 2) if pair != (98, 99)}
