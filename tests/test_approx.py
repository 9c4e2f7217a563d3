"""Estimates stay within their stated error on real tables."""

from __future__ import annotations

from basketpairs import jobs
from conftest import duck


def test_orders_per_product_estimate(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact = dict(duck(folder, """SELECT product_id, COUNT(DISTINCT order_id) AS n FROM order_products
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1""").itertuples(index=False))
    est = {r.product_id: r.est_orders for r in jobs.approx_orders_per_product(spark, folder).collect()}
    assert est.keys() == exact.keys()
    for p, n in exact.items():
        assert est[p] == n if n <= 100 else abs(est[p] - n) <= 0.05 * n


def test_distinct_pairs_estimate(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact = duck(folder, jobs.DISTINCT_PAIR_COUNTS_SQL).shape[0]
    est = jobs.approx_distinct_pairs(spark, folder).first().est_pairs
    assert abs(est - exact) <= 0.03 * exact


def test_percentiles_by_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    counts = sorted(duck(folder, jobs.PAIR_COUNTS_SQL)["pair_count"].tolist())
    n = len(counts)
    for r in jobs.approx_pair_count_percentiles(spark, folder).collect():
        target = r.percentile / 100 * n
        lo = sum(1 for c in counts if c < r.value)
        hi = sum(1 for c in counts if c <= r.value)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_top_pairs_and_sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    exact = duck(folder, jobs.TOP_PAIRS_SQL)
    got = jobs.approx_top_pairs(spark, folder).orderBy("rank").toPandas()
    assert got["est_count"].tolist() == exact["pair_count"].tolist()
    sample = jobs.sampled_pair_counts(spark, folder)
    assert sample.where("est_count % 10 != 0").count() == 0
