"""Ready-to-run jobs over a folder of tables.

Each function takes a session and a folder holding the tables as
``<folder>/<table>.parquet`` and returns the job's result as a DataFrame.
Where a result can be stated in SQL, the SQL (DuckDB dialect, tables as
views under their own names) sits beside the job as a constant; the test
suite runs both and compares them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.operators import approx, graph, itemsets, measures, models, orders, pairs, profile
from basketpairs.operators.pairs import order_lines, pair_counts
from basketpairs.plans import job as job_plan
from basketpairs.plans import erasure, incremental
from basketpairs.plans.job import read_complete, read_pair_file, table_job
from basketpairs.session import fresh_dir, stored
from basketpairs.sources import exports


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return order_lines(read_table(spark, folder, "order_products"))


# The order lines the pair jobs count, and the bag pair counts over them.
LINES_CTE = """
WITH l AS (
  SELECT order_id, product_id FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
c AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*)::BIGINT AS pair_count
  FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2)
"""

# Distinct orders per pair and per product, for the once-per-order measures.
DISTINCT_CTE = """
WITH d AS (
  SELECT DISTINCT order_id, product_id FROM order_products
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
both_o AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*)::BIGINT AS both_orders
  FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2),
po AS (SELECT product_id, COUNT(*) AS n FROM d GROUP BY 1),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM d)
"""

# The current state of every order from the header log.
STATE_CTE = """
WITH s AS (
  SELECT order_id, version, shopper_id,
         CASE WHEN lower(trim(status)) = 'canceled' THEN 'cancelled' ELSE lower(trim(status)) END
           AS status,
         channel, placed_at, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY version DESC) AS rn
        FROM basket_orders)
  WHERE rn = 1)
"""


# ---------------------------------------------------------------- pair counts

PAIR_COUNTS_SQL = LINES_CTE + "SELECT * FROM c"


def basket_pairs_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table job: count pairs of ``order_products``, store them, read them back."""
    out = fresh_dir(spark, "pair-counts")
    table_job(spark, read_table(spark, folder, "order_products"), out)
    return read_complete(spark, out, fmt="parquet")


def pair_counts_of(spark: SparkSession, folder: str) -> DataFrame:
    """Bag pair counts of ``order_products`` (not stored)."""
    return pair_counts(_lines(spark, folder))


DISTINCT_PAIR_COUNTS_SQL = DISTINCT_CTE + """
SELECT product_a, product_b, both_orders AS pair_count FROM both_o"""


def basket_pairs_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs counted once per order: distinct orders holding both products."""
    return pair_counts(_lines(spark, folder), distinct=True)


ORDER_BASKETS_SQL = """
SELECT order_id, list_sort(list(product_id)) AS products, COUNT(*)::BIGINT AS n_lines,
       COUNT(DISTINCT product_id)::BIGINT AS n_products
FROM order_products WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"""


def order_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's products as a sorted list, repeats kept."""
    return pairs.baskets(_lines(spark, folder))


PAIR_OCCURRENCES_SQL = """
WITH l AS (SELECT order_id, product_id FROM order_products
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.order_id, a.product_id AS product_a, b.product_id AS product_b
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id"""


def basket_pair_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of lines of one order with different products, as a bag."""
    return pairs.pair_occurrences(_lines(spark, folder))


PARTITIONED_LINES_SQL = "SELECT order_id, product_id FROM order_products"


def partition_by_order(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines placed in 9 partitions by order, rows unchanged."""
    t = read_table(spark, folder, "order_products").select("order_id", "product_id")
    return pairs.partition_by_order(t, 9)


FORMAT_PAIR_LINES_SQL = LINES_CTE + """
SELECT concat_ws(',', product_a, product_b, pair_count) AS value FROM c"""


def format_pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts rendered as the job's result lines."""
    return measures.format_pair_lines(pair_counts(_lines(spark, folder)))


def write_pair_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the counts as one headerless file in a new folder and read it back."""
    out = fresh_dir(spark, "pair-file")
    job_plan.write_pair_file(pair_counts(_lines(spark, folder)), out)
    return read_pair_file(spark, out)


FREQUENT_PAIRS_SQL = LINES_CTE + "SELECT * FROM c WHERE pair_count >= 20"


def frequent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs bought together at least 20 times."""
    return measures.frequent_pairs(pair_counts(_lines(spark, folder)), 20)


TOP_PAIRS_SQL = LINES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, pair_count
FROM c ORDER BY pair_count DESC, product_a, product_b LIMIT 100"""


def top_pairs_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 pairs bought together most often."""
    return measures.top_pairs(pair_counts(_lines(spark, folder)), 100)


TOP_PARTNERS_SQL = LINES_CTE + """,
s AS (SELECT product_a AS product_id, product_b AS partner_id, pair_count FROM c
      UNION ALL SELECT product_b, product_a, pair_count FROM c)
SELECT product_id, rank, partner_id, pair_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id
                                    ORDER BY pair_count DESC, partner_id) AS INTEGER) AS rank
  FROM s) WHERE rank <= 10"""


def top_partners_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's ten most frequent partners."""
    return measures.top_partners(pair_counts(_lines(spark, folder)), 10)


PAIR_COUNT_HISTOGRAM_SQL = LINES_CTE + """
SELECT pair_count, COUNT(*)::BIGINT AS pairs FROM c GROUP BY 1"""


def pair_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many pairs reach each count."""
    return measures.pair_count_histogram(pair_counts(_lines(spark, folder)))


PAIR_COUNTS_NAMED_SQL = LINES_CTE + """
SELECT c.product_a, c.product_b, c.pair_count, pa.product_name AS name_a,
       pa.department AS department_a, pb.product_name AS name_b, pb.department AS department_b
FROM c LEFT JOIN products pa ON pa.product_id = c.product_a
       LEFT JOIN products pb ON pb.product_id = c.product_b"""


def pair_counts_named(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts with catalog names and departments."""
    return measures.pair_counts_named(pair_counts(_lines(spark, folder)),
                                      read_table(spark, folder, "products"))


DEPARTMENT_PAIR_COUNTS_SQL = LINES_CTE + """,
dep AS (SELECT product_id, lower(trim(department)) AS d FROM products),
j AS (SELECT coalesce(da.d, 'unknown') AS x, coalesce(db.d, 'unknown') AS y, c.pair_count
      FROM c LEFT JOIN dep da ON da.product_id = c.product_a
             LEFT JOIN dep db ON db.product_id = c.product_b)
SELECT least(x, y) AS department_a, greatest(x, y) AS department_b,
       SUM(pair_count)::BIGINT AS pair_count
FROM j GROUP BY 1, 2"""


def department_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts rolled up to catalog departments."""
    return measures.department_pair_counts(pair_counts(_lines(spark, folder)),
                                           read_table(spark, folder, "products"))


ASSOCIATION_SQL = DISTINCT_CTE + """
SELECT b.product_a, b.product_b, b.both_orders,
       b.both_orders / t.n AS support,
       b.both_orders / pa.n AS confidence_ab,
       b.both_orders / pb.n AS confidence_ba,
       b.both_orders * t.n / (pa.n * pb.n) AS lift
FROM both_o b JOIN po pa ON pa.product_id = b.product_a
              JOIN po pb ON pb.product_id = b.product_b, total t"""


def pair_association_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Support, confidence and lift of every pair."""
    return measures.pair_association_measures(_lines(spark, folder))


SIMILARITY_SQL = DISTINCT_CTE + """
SELECT b.product_a, b.product_b, b.both_orders,
       b.both_orders / (pa.n + pb.n - b.both_orders) AS jaccard,
       b.both_orders / sqrt(pa.n * pb.n) AS cosine
FROM both_o b JOIN po pa ON pa.product_id = b.product_a
              JOIN po pb ON pb.product_id = b.product_b"""


def product_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Jaccard and cosine similarity of co-occurring products."""
    return measures.product_similarity(_lines(spark, folder))


# ------------------------------------------------------------------- profiles

PROFILE_SQL = """
SELECT COUNT(*)::BIGINT AS rows,
       COUNT(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_order_ids,
       COUNT(*) FILTER (WHERE product_id IS NULL)::BIGINT AS null_product_ids,
       COUNT(DISTINCT order_id)::BIGINT AS orders,
       COUNT(DISTINCT product_id)::BIGINT AS products,
       (SELECT coalesce(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM order_products
          WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY order_id, product_id))::BIGINT
         AS repeated_lines,
       (SELECT coalesce(MAX(n), 0) FROM (SELECT COUNT(*) AS n FROM order_products
          WHERE order_id IS NOT NULL GROUP BY order_id))::BIGINT AS max_basket,
       (SELECT COUNT(*) FROM (SELECT COUNT(*) AS n FROM order_products
          WHERE order_id IS NOT NULL GROUP BY order_id) WHERE n = 1)::BIGINT AS single_line_orders
FROM order_products"""


def order_lines_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile of the order line table."""
    return profile.order_lines_profile(read_table(spark, folder, "order_products"))


REPEATED_LINES_SQL = """
SELECT order_id, product_id, COUNT(*)::BIGINT AS line_count FROM order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2"""


def repeated_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Products on more than one line of the same order."""
    return profile.repeated_order_lines(_lines(spark, folder))


ORPHAN_SQL = """
SELECT product_id, COUNT(*)::BIGINT AS line_count, COUNT(DISTINCT order_id)::BIGINT AS order_count
FROM order_products
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
GROUP BY 1"""


def orphan_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids on orders that the catalog does not know."""
    return profile.orphan_product_lines(_lines(spark, folder), read_table(spark, folder, "products"))


ORDER_CONTRIBUTIONS_SQL = """
WITH m AS (SELECT order_id, product_id, COUNT(*) AS m FROM order_products
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
SELECT order_id, SUM(m)::BIGINT AS n_lines, COUNT(*)::BIGINT AS n_products,
       ((SUM(m) * SUM(m) - SUM(m * m)) / 2)::BIGINT AS pair_occurrences
FROM m GROUP BY 1"""


def order_pair_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: lines, products and pair occurrences added."""
    return profile.order_pair_contributions(_lines(spark, folder))


BASKET_SIZES_SQL = """
WITH s AS (SELECT order_id, COUNT(*) AS n FROM order_products
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1)
SELECT n::BIGINT AS n_lines, COUNT(*)::BIGINT AS orders, (n * COUNT(*))::BIGINT AS lines
FROM s GROUP BY n"""


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per basket size."""
    return profile.basket_size_distribution(_lines(spark, folder))


PRODUCT_ORDER_COUNTS_SQL = """
WITH l AS (SELECT order_id, product_id FROM order_products
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id, COUNT(*)::BIGINT AS line_count, COUNT(DISTINCT order_id)::BIGINT AS order_count,
       COUNT(DISTINCT order_id) / (SELECT COUNT(DISTINCT order_id) FROM l) AS share
FROM l GROUP BY 1"""


def product_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: lines, distinct orders and share of all orders."""
    return profile.product_order_counts(_lines(spark, folder))


SKEW_REPORT_SQL = LINES_CTE + """,
p AS (SELECT product_id, COUNT(*) AS line_count FROM l GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY line_count DESC, product_id) AS INTEGER) AS rank,
             product_id, line_count FROM p ORDER BY line_count DESC, product_id LIMIT 20),
partners AS (SELECT x AS product_id, COUNT(*) AS n FROM (
  SELECT product_a AS x FROM c UNION ALL SELECT product_b FROM c) GROUP BY 1)
SELECT r.rank, r.product_id, r.line_count::BIGINT AS line_count,
       r.line_count / (SELECT COUNT(*) FROM l) AS line_share,
       coalesce(partners.n, 0)::BIGINT AS partner_count
FROM r LEFT JOIN partners ON partners.product_id = r.product_id"""


def product_skew_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 products with the most lines, their share and partner count."""
    return profile.product_skew_report(_lines(spark, folder), 20)


# ---------------------------------------------------------------- order state

LATEST_STATE_SQL = STATE_CTE + "SELECT * FROM s"


def latest_order_state(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every order from its change log."""
    return orders.latest_order_state(read_table(spark, folder, "basket_orders"))


DELIVERED_PAIRS_SQL = STATE_CTE + """,
l AS (SELECT order_id, product_id FROM order_products
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL
        AND order_id IN (SELECT order_id FROM s WHERE status = 'delivered'))
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*)::BIGINT AS pair_count
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"""


def pair_counts_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts over delivered orders only."""
    return orders.pair_counts_delivered(_lines(spark, folder),
                                        read_table(spark, folder, "basket_orders"))


MONTHS_CTE = """
WITH om AS (
  SELECT order_id, CAST(date_trunc('month', MIN(placed_at) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM basket_orders WHERE placed_at IS NOT NULL GROUP BY 1),
l AS (SELECT o.order_id, o.product_id, om.month FROM order_products o JOIN om USING (order_id)
      WHERE o.product_id IS NOT NULL),
mc AS (SELECT a.month, a.product_id AS product_a, b.product_id AS product_b,
              COUNT(*)::BIGINT AS pair_count
       FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
       GROUP BY 1, 2, 3)
"""

PAIR_COUNTS_BY_MONTH_SQL = MONTHS_CTE + "SELECT * FROM mc"


def pair_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts per calendar month of the order."""
    return orders.pair_counts_by_month(_lines(spark, folder),
                                       read_table(spark, folder, "basket_orders"))


PAIR_TREND_SQL = MONTHS_CTE + """,
months AS (SELECT DISTINCT month FROM l),
prev AS (SELECT CAST(month + INTERVAL 1 MONTH AS DATE) AS month, product_a, product_b,
                pair_count AS prev_count FROM mc)
SELECT coalesce(mc.month, prev.month) AS month,
       coalesce(mc.product_a, prev.product_a) AS product_a,
       coalesce(mc.product_b, prev.product_b) AS product_b,
       coalesce(mc.pair_count, 0)::BIGINT AS pair_count,
       coalesce(prev.prev_count, 0)::BIGINT AS prev_count,
       (coalesce(mc.pair_count, 0) - coalesce(prev.prev_count, 0))::BIGINT AS change
FROM mc FULL JOIN (SELECT * FROM prev WHERE month IN (SELECT month FROM months)) prev
  ON mc.month = prev.month AND mc.product_a = prev.product_a AND mc.product_b = prev.product_b"""


def pair_trend_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair's monthly count against the month before."""
    return orders.pair_trend_month_over_month(_lines(spark, folder),
                                              read_table(spark, folder, "basket_orders"))


RECONCILIATION_SQL = STATE_CTE + """,
n AS (SELECT order_id, COUNT(*) AS n_lines FROM order_products
      WHERE order_id IS NOT NULL GROUP BY 1)
SELECT coalesce(n.order_id, s.order_id) AS order_id, coalesce(n.n_lines, 0)::BIGINT AS n_lines,
       s.order_id IS NOT NULL AS has_header, s.status AS current_status
FROM n FULL JOIN s ON n.order_id = s.order_id"""


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with lines against orders with headers."""
    return orders.order_reconciliation(read_table(spark, folder, "order_products"),
                                       read_table(spark, folder, "basket_orders"))


# ------------------------------------------------------------- export files

VALID_LINE_CTE = r"""
WITH v AS (
  SELECT file_name, line_no, line,
         CASE WHEN line_no = 1 AND starts_with(regexp_replace(line, '\r$', ''), chr(65279))
              THEN substr(regexp_replace(line, '\r$', ''), 2)
              ELSE regexp_replace(line, '\r$', '') END AS value
  FROM order_lines_raw),
k AS (
  SELECT *, regexp_full_match(value, '[+-]?[0-9]+,[+-]?[0-9]+(,.*)?', 's')
            AND TRY_CAST(split_part(value, ',', 1) AS BIGINT) IS NOT NULL
            AND TRY_CAST(split_part(value, ',', 2) AS BIGINT) IS NOT NULL AS valid
  FROM v)
"""

VALIDATE_FILES_SQL = VALID_LINE_CTE + """
SELECT file_name, COUNT(*)::BIGINT AS total_lines,
       COUNT(*) FILTER (WHERE NOT valid)::BIGINT AS bad_lines,
       MIN(line_no) FILTER (WHERE NOT valid)::BIGINT AS first_bad_line_no,
       CASE WHEN COUNT(*) FILTER (WHERE NOT valid) = 0 THEN 'ok' ELSE 'failed' END AS status
FROM k GROUP BY 1"""


def validate_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which export files would fail, and at which line."""
    return exports.validate_files(read_table(spark, folder, "order_lines_raw"))


QUARANTINE_KEYS_SQL = VALID_LINE_CTE + "SELECT file_name, line_no, line FROM k WHERE NOT valid"


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every bad export line with where it came from and why, stored as a quarantine table."""
    out = fresh_dir(spark, "quarantine")
    return exports.write_quarantine(read_table(spark, folder, "order_lines_raw"), out)


PARSE_LINES_SQL = VALID_LINE_CTE + """
SELECT file_name, line_no, CAST(split_part(value, ',', 1) AS BIGINT) AS order_id,
       CAST(split_part(value, ',', 2) AS BIGINT) AS product_id
FROM k WHERE valid"""


def parse_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines from the valid export lines."""
    return exports.parse_lines(read_table(spark, folder, "order_lines_raw"))


TOLERANT_PAIRS_SQL = VALID_LINE_CTE + """,
l AS (SELECT CAST(split_part(value, ',', 1) AS BIGINT) AS order_id,
             CAST(split_part(value, ',', 2) AS BIGINT) AS product_id FROM k WHERE valid)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*)::BIGINT AS pair_count
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2"""


def basket_pairs_csv_tolerant(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts over all export files together, bad lines skipped.

    The skipped lines are first stored in a quarantine table, so nothing is
    dropped without a record.
    """
    raw = read_table(spark, folder, "order_lines_raw")
    exports.write_quarantine(raw, fresh_dir(spark, "quarantine"))
    return pair_counts(order_lines(exports.parse_lines(raw)))


MERGE_EXPORT_COUNTS_SQL = VALID_LINE_CTE + """,
okf AS (SELECT file_name FROM k GROUP BY 1 HAVING bool_and(valid)),
e AS (SELECT CAST(split_part(value, ',', 1) AS BIGINT) AS order_id,
             CAST(split_part(value, ',', 2) AS BIGINT) AS product_id
      FROM k WHERE file_name IN (SELECT file_name FROM okf)),
t AS (SELECT order_id, product_id FROM order_products
      WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
ce AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
       FROM e a JOIN e b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2),
ct AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
       FROM t a JOIN t b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, SUM(n)::BIGINT AS pair_count
FROM (SELECT * FROM ce UNION ALL SELECT * FROM ct) GROUP BY 1, 2"""


def merge_export_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of clean export files added to the counts of the order line table.

    An order id that both sources use means two orders, so lines never pair across sources.
    """
    clean = order_lines(exports.lines_of_clean_files(read_table(spark, folder, "order_lines_raw")))
    lines = clean.withColumn("source", F.lit(1)).unionByName(_lines(spark, folder).withColumn("source", F.lit(2)))
    return pair_counts(lines, order_keys=["source", "order_id"])


# ---------------------------------------------------------------- estimates

def approx_orders_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per product (HyperLogLog)."""
    return approx.approx_orders_per_product(_lines(spark, folder))


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct co-occurring pairs."""
    return approx.approx_distinct_pairs(_lines(spark, folder))


def approx_top_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most bought-together pairs with their counts."""
    return approx.approx_top_pairs(_lines(spark, folder), 100)


def approx_pair_count_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles 50, 90, 99 and 99.9 of the pair counts."""
    return approx.approx_pair_count_percentiles(_lines(spark, folder))


def sampled_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts from a 10% sample of orders, scaled up."""
    return approx.sampled_pair_counts(_lines(spark, folder), 0.1)


# ----------------------------------------------------- incremental stored jobs

def ingest_order_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export files that pass validation; loading again adds nothing."""
    root = fresh_dir(spark, "ingest")
    raw = read_table(spark, folder, "order_lines_raw")
    incremental.ingest_exports(spark, raw, root)
    incremental.ingest_exports(spark, raw, root)
    return incremental.read_ingested(spark, root)


INGEST_SQL = VALID_LINE_CTE + """,
okf AS (SELECT file_name FROM k GROUP BY 1 HAVING bool_and(valid))
SELECT file_name, line_no, CAST(split_part(value, ',', 1) AS BIGINT) AS order_id,
       CAST(split_part(value, ',', 2) AS BIGINT) AS product_id
FROM k WHERE file_name IN (SELECT file_name FROM okf)"""


def order_state_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the header change log in daily batches to a stored current-order table."""
    root = fresh_dir(spark, "order-state")
    incremental.upsert_order_state(spark, read_table(spark, folder, "basket_orders"), root)
    return incremental.read_order_state(spark, root)


def incremental_pair_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each day's orders into stored pair totals; ends equal to a full recount."""
    root = fresh_dir(spark, "pair-merge")
    incremental.merge_daily_pair_counts(
        spark, _lines(spark, folder), read_table(spark, folder, "basket_orders"), root)
    return incremental.read_pair_totals(spark, root)


ERASURE_SQL = """
WITH s AS (SELECT shopper_id FROM basket_orders WHERE shopper_id IS NOT NULL
           GROUP BY 1 ORDER BY COUNT(DISTINCT order_id) DESC, 1 LIMIT 1),
g AS (SELECT DISTINCT order_id FROM basket_orders JOIN s USING (shopper_id)),
l AS (SELECT p.order_id, p.product_id, g.order_id IS NULL AS stays FROM order_products p LEFT JOIN g USING (order_id)
      WHERE p.order_id IS NOT NULL AND p.product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*)::BIGINT AS old_count,
       COUNT(*) FILTER (WHERE a.stays)::BIGINT AS new_count
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING old_count != new_count"""


def erase_shopper_orders(spark: SparkSession, folder: str, shopper_id: int | None = None) -> DataFrame:
    """Store all order data, then erase a shopper from it (by default the one with the most orders).

    Returns the pairs whose bought-together count changed.
    """
    headers = read_table(spark, folder, "basket_orders")
    store = erasure.OrderStore(spark, fresh_dir(spark, "order-store"))
    store.save(read_table(spark, folder, "order_products"), headers)
    return store.erase(erasure.busiest_shopper(headers) if shopper_id is None else shopper_id)


# ---------------------------------------------------------------- the graph

#: Edges of the clustered graphs need at least this many shared orders.
GRAPH_MIN_COUNT = 5

GRAPH_EDGES_CTE = LINES_CTE + """,
e AS (SELECT product_a AS a, product_b AS b FROM c WHERE pair_count >= 5),
u AS (SELECT a AS x, b AS y FROM e UNION ALL SELECT b, a FROM e)
"""

COMPONENTS_SQL = GRAPH_EDGES_CTE.replace("WITH l AS", "WITH RECURSIVE l AS") + """,
reach(src, dst) AS (
  SELECT DISTINCT x, x FROM u
  UNION SELECT r.src, u.y FROM reach r JOIN u ON u.x = r.dst),
comp AS (SELECT src AS product_id, MIN(dst) AS component_id FROM reach GROUP BY 1)
SELECT product_id, component_id,
       (COUNT(*) OVER (PARTITION BY component_id))::BIGINT AS component_size
FROM comp"""


def product_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected clusters of products bought together at least 5 times."""
    edges = graph.edges_of(pair_counts(_lines(spark, folder)), GRAPH_MIN_COUNT)
    return graph.connected_components(edges)


TRIANGLES_SQL = GRAPH_EDGES_CTE + """,
deg AS (SELECT x, COUNT(*) AS d FROM u GROUP BY 1),
tri AS (SELECT n1.x AS p, COUNT(*) AS t
        FROM u n1 JOIN u n2 ON n1.x = n2.x AND n1.y < n2.y
        JOIN e ON e.a = n1.y AND e.b = n2.y GROUP BY 1)
SELECT deg.x AS product_id, deg.d::BIGINT AS degree, coalesce(tri.t, 0)::BIGINT AS triangles
FROM deg LEFT JOIN tri ON tri.p = deg.x"""


def product_triangles(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: neighbours and closed triangles among edges of count >= 5."""
    # Stored, as the measure reads its edges several times.
    edges = graph.edges_of(pair_counts(_lines(spark, folder)), GRAPH_MIN_COUNT)
    return graph.triangles(stored(edges, "edges"))


def product_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted PageRank of products over all bought-together pairs."""
    edges = graph.edges_of(pair_counts(_lines(spark, folder)), 1)
    return graph.pagerank(stored(edges, "edges"))


def product_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of products shopped together more often than chance.

    Pairs shared by at least 5 orders are scored by lift; each product keeps
    the partners that also rank it among their 10 best, and label
    propagation groups the resulting graph.  Lift rather than raw counts
    keeps a staple bought with everything from absorbing every product.
    """
    scored = measures.pair_association_measures(_lines(spark, folder)).where(
        F.col("both_orders") >= GRAPH_MIN_COUNT)
    return graph.label_propagation(graph.mutual_top_neighbors(scored, "lift", 10))


# ------------------------------------------------------------------ itemsets

def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """Product sets of two or more items in at least 1% of orders."""
    return itemsets.frequent_product_sets(_lines(spark, folder))


def itemset_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Association rules from the frequent sets, confidence at least 0.3."""
    return itemsets.association_rules(_lines(spark, folder), min_confidence=0.3)


# -------------------------------------------------------------------- models

def product_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A 32-dimensional vector per product learned from baskets."""
    return models.product_embeddings(_lines(spark, folder))


def product_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Products grouped into 16 clusters by their basket embeddings."""
    return models.product_clusters(models.product_embeddings(_lines(spark, folder)), k=16)


def shopper_product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products per shopper from implicit-feedback ALS over their order lines."""
    state = orders.latest_order_state(read_table(spark, folder, "basket_orders"))
    return models.recommend_for_shoppers(_lines(spark, folder), state.select("order_id", "shopper_id"))


def basket_completion_model(spark: SparkSession, folder: str) -> DataFrame:
    """Completion of held-out baskets by an item-neighbour model trained on the other orders.

    10% of orders (by hash) are held out; half of each held-out basket is
    shown to the model and the five best proposals are returned with
    ``hit`` telling whether the product is in the hidden half.
    """
    train, test = models.split_orders(_lines(spark, folder))
    model = stored(models.item_neighbors(train, pair_counts(train, distinct=True)), "neighbours")
    given, hidden = models.hide_half(test)
    predicted = models.complete_baskets(given, model, top=5)
    return predicted.join(hidden.withColumn("hit", F.lit(True)), ["order_id", "product_id"], "left") \
        .select("order_id", "rank", "product_id", "score",
                F.coalesce("hit", F.lit(False)).alias("hit"))


def basket_pairs_partition_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """The table job at 9, 18, 27 and 36 shuffle partitions, with rows, total and seconds per run."""
    table = read_table(spark, folder, "order_products")
    return job_plan.partition_sweep(spark, table, fresh_dir(spark, "sweep"))


# ------------------------------------------------------- further pair reports

CHANNEL_PAIRS_SQL = STATE_CTE + """,
l AS (SELECT o.order_id, o.product_id, coalesce(lower(trim(s.channel)), 'unknown') AS channel
      FROM order_products o JOIN s USING (order_id)
      WHERE o.order_id IS NOT NULL AND o.product_id IS NOT NULL)
SELECT a.channel, a.product_id AS product_a, b.product_id AS product_b,
       COUNT(*)::BIGINT AS pair_count
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3"""


def channel_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bought-together counts per order channel, to see whether baskets differ by channel."""
    return orders.pair_counts_by_channel(_lines(spark, folder),
                                         read_table(spark, folder, "basket_orders"))


SHOPPER_REPEAT_PAIRS_SQL = STATE_CTE + """,
d AS (SELECT DISTINCT o.order_id, o.product_id, s.shopper_id
      FROM order_products o JOIN s USING (order_id)
      WHERE o.order_id IS NOT NULL AND o.product_id IS NOT NULL AND s.shopper_id IS NOT NULL)
SELECT a.shopper_id, a.product_id AS product_a, b.product_id AS product_b,
       COUNT(*)::BIGINT AS orders
FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 3 HAVING COUNT(*) >= 2"""


def shopper_repeat_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs each shopper bought together in two or more orders, for personal reorder lists."""
    return orders.shopper_repeat_pairs(_lines(spark, folder),
                                       read_table(spark, folder, "basket_orders"))


PAIR_LIFT_BY_MONTH_SQL = """
WITH om AS (
  SELECT order_id, CAST(date_trunc('month', MIN(placed_at) AT TIME ZONE 'UTC') AS DATE) AS month
  FROM basket_orders WHERE placed_at IS NOT NULL GROUP BY 1),
d AS (SELECT DISTINCT o.order_id, o.product_id, om.month
      FROM order_products o JOIN om USING (order_id) WHERE o.product_id IS NOT NULL),
both_m AS (SELECT a.month, a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n
           FROM d a JOIN d b ON a.order_id = b.order_id AND a.product_id < b.product_id
           GROUP BY 1, 2, 3),
pm AS (SELECT month, product_id, COUNT(*) AS n FROM d GROUP BY 1, 2),
nm AS (SELECT month, COUNT(DISTINCT order_id) AS n FROM d GROUP BY 1)
SELECT x.month, x.product_a, x.product_b, x.n::BIGINT AS both_orders,
       x.n * nm.n / (pa.n * pb.n) AS lift
FROM both_m x JOIN pm pa ON pa.month = x.month AND pa.product_id = x.product_a
              JOIN pm pb ON pb.month = x.month AND pb.product_id = x.product_b
              JOIN nm ON nm.month = x.month"""


def pair_lift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Lift of each pair per month, to tell seasonal combinations from lasting ones."""
    return orders.pair_lift_by_month(_lines(spark, folder),
                                     read_table(spark, folder, "basket_orders"))
