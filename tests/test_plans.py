"""Physical plans: pruned scans, pushed filters, two shuffles, no Python in the hot path."""

from __future__ import annotations

from basketpairs.operators.pairs import order_lines, pair_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_pair_count_plan(spark, data_dir):
    t = spark.read.parquet(f"{data_dir}/sf0.001/order_products.parquet")
    counts = pair_counts(order_lines(t))
    plan = plan_of(counts)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hot_orders_are_tagged_by_broadcast(spark):
    rows = [(1, p) for p in range(50)] + [(2, 1), (2, 2)]
    lines = order_lines(spark.createDataFrame(rows, "order_id bigint, product_id bigint"))
    plan = plan_of(pair_counts(lines, hot_lines=10))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
