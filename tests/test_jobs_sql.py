"""Every job with stated SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import os

import pytest

from basketpairs import jobs
from conftest import assert_same_rows, duck

CASES = [
    ("basket_pairs_table_job", "PAIR_COUNTS_SQL"),
    ("basket_pairs_distinct_orders", "DISTINCT_PAIR_COUNTS_SQL"),
    ("order_baskets", "ORDER_BASKETS_SQL"),
    ("basket_pair_occurrences", "PAIR_OCCURRENCES_SQL"),
    ("partition_by_order", "PARTITIONED_LINES_SQL"),
    ("format_pair_lines", "FORMAT_PAIR_LINES_SQL"),
    ("write_pair_file", "PAIR_COUNTS_SQL"),
    ("frequent_pairs", "FREQUENT_PAIRS_SQL"),
    ("top_pairs_overall", "TOP_PAIRS_SQL"),
    ("top_partners_per_product", "TOP_PARTNERS_SQL"),
    ("pair_count_histogram", "PAIR_COUNT_HISTOGRAM_SQL"),
    ("pair_counts_named", "PAIR_COUNTS_NAMED_SQL"),
    ("department_pair_counts", "DEPARTMENT_PAIR_COUNTS_SQL"),
    ("pair_association_measures", "ASSOCIATION_SQL"),
    ("product_similarity", "SIMILARITY_SQL"),
    ("order_lines_profile", "PROFILE_SQL"),
    ("repeated_order_lines", "REPEATED_LINES_SQL"),
    ("orphan_product_lines", "ORPHAN_SQL"),
    ("order_pair_contributions", "ORDER_CONTRIBUTIONS_SQL"),
    ("basket_size_distribution", "BASKET_SIZES_SQL"),
    ("product_order_counts", "PRODUCT_ORDER_COUNTS_SQL"),
    ("product_skew_report", "SKEW_REPORT_SQL"),
    ("latest_order_state", "LATEST_STATE_SQL"),
    ("pair_counts_delivered_orders", "DELIVERED_PAIRS_SQL"),
    ("pair_counts_by_month", "PAIR_COUNTS_BY_MONTH_SQL"),
    ("pair_trend_month_over_month", "PAIR_TREND_SQL"),
    ("order_reconciliation", "RECONCILIATION_SQL"),
    ("validate_order_files", "VALIDATE_FILES_SQL"),
    ("parse_order_lines", "PARSE_LINES_SQL"),
    ("basket_pairs_csv_tolerant", "TOLERANT_PAIRS_SQL"),
    ("merge_export_counts", "MERGE_EXPORT_COUNTS_SQL"),
    ("ingest_order_exports", "INGEST_SQL"),
    ("order_state_upsert", "LATEST_STATE_SQL"),
    ("incremental_pair_merge", "PAIR_COUNTS_SQL"),
    ("product_graph_components", "COMPONENTS_SQL"),
    ("product_triangles", "TRIANGLES_SQL"),
    ("channel_pair_counts", "CHANNEL_PAIRS_SQL"),
    ("shopper_repeat_pairs", "SHOPPER_REPEAT_PAIRS_SQL"),
    ("pair_lift_by_month", "PAIR_LIFT_BY_MONTH_SQL"),
    ("erase_shopper_orders", "ERASURE_SQL"),
]

# The odd copy holds NULL ids, repeated rows and repeated keys.
ODD_CASES = ["basket_pairs_table_job", "basket_pairs_distinct_orders", "latest_order_state",
             "pair_counts_by_month", "validate_order_files", "parse_order_lines",
             "order_lines_profile", "order_reconciliation", "ingest_order_exports",
             "erase_shopper_orders"]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_dir, name, sql):
    folder = f"{data_dir}/sf0.001"
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(got, duck(folder, getattr(jobs, sql)))


@pytest.mark.parametrize("name", ODD_CASES)
def test_job_matches_sql_on_odd_rows(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd-row copy of the tables")
    sql = dict(CASES)[name]
    got = getattr(jobs, name)(spark, folder).toPandas()
    assert_same_rows(got, duck(folder, getattr(jobs, sql)))
