"""Measures and reports built on the pair counts.

All of them start from :func:`basketpairs.operators.pairs.pair_counts`; the
per-product side tables they join (order counts, catalog rows) hold one row
per product and are broadcast after a size check, so the large pair table is
never shuffled by a single, possibly hot, product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.functions.text import pair_line
from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.pairs import ORDER, PRODUCT, both_ways, pair_counts


def orders_per_product(lines: DataFrame) -> DataFrame:
    """``(product_id, orders)``: how many different orders hold each product."""
    return lines.select(PRODUCT, ORDER).distinct().groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("orders"))


def _with_product_orders(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    per_product = broadcast_if_small(orders_per_product(lines), cache=True)
    a = per_product.select(F.col(PRODUCT).alias("product_a"), F.col("orders").alias("_orders_a"))
    b = per_product.select(F.col(PRODUCT).alias("product_b"), F.col("orders").alias("_orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b")


def pair_association_measures(lines: DataFrame) -> DataFrame:
    """Support, confidence both ways and lift of every pair, over distinct orders."""
    n = lines.agg(F.countDistinct(ORDER)).scalar()
    both = pair_counts(lines, distinct=True).withColumnRenamed("pair_count", "both_orders")
    j = _with_product_orders(both, lines)
    return j.select(
        "product_a", "product_b", F.col("both_orders").cast("bigint"),
        (F.col("both_orders") / n).cast("double").alias("support"),
        (F.col("both_orders") / F.col("_orders_a")).cast("double").alias("confidence_ab"),
        (F.col("both_orders") / F.col("_orders_b")).cast("double").alias("confidence_ba"),
        (F.col("both_orders") / F.col("_orders_a") * (n / F.col("_orders_b")))
        .cast("double").alias("lift"),
    )


def product_similarity(lines: DataFrame) -> DataFrame:
    """Jaccard and cosine similarity of every co-occurring pair over the orders holding them."""
    both = pair_counts(lines, distinct=True).withColumnRenamed("pair_count", "both_orders")
    j = _with_product_orders(both, lines)
    return j.select(
        "product_a", "product_b", F.col("both_orders").cast("bigint"),
        (F.col("both_orders") / (F.col("_orders_a") + F.col("_orders_b") - F.col("both_orders")))
        .cast("double").alias("jaccard"),
        (F.col("both_orders") / F.sqrt(F.col("_orders_a").cast("double") * F.col("_orders_b")))
        .cast("double").alias("cosine"),
    )


def lifted_pairs(lines: DataFrame, min_orders: int, min_lift: float) -> DataFrame:
    """Pairs that share ``min_orders`` orders and ``min_lift`` times as many as independent products would."""
    n = lines.agg(F.countDistinct(ORDER)).scalar()
    both = pair_counts(lines, distinct=True).where(F.col("pair_count") >= min_orders)
    exact = [F.col(c).cast("decimal(20,0)") for c in ("pair_count", "_orders_a", "_orders_b")]
    return _with_product_orders(both, lines).where(exact[0] * n >= exact[1] * exact[2] * min_lift).select(
        "product_a", "product_b", "pair_count")


def frequent_pairs(counts: DataFrame, min_count: int = 20) -> DataFrame:
    """Only pairs whose count reaches ``min_count``."""
    return counts.where(F.col("pair_count") >= min_count)


def top_pairs(counts: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` pairs by count, ties by ``product_a`` then ``product_b``, ranked from 1.

    Each task keeps its own best ``top`` rows before the final merge, so only
    ``top`` rows per task cross the network.
    """
    order = [F.col("pair_count").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_a", "product_b", F.col("pair_count").cast("bigint"))


def top_partners(counts: DataFrame, top: int = 10) -> DataFrame:
    """For each product, its ``top`` partners by pair count (ties by partner id).

    Each pair row is turned into both orientations in one pass, so the pair
    count is computed once.  The rank filter is planned as a per-task group
    limit before the shuffle, so a product paired with everything sends only
    ``top`` rows per task.
    """
    sides = both_ways(counts, PRODUCT, "partner_id", "pair_count")
    w = Window.partitionBy(PRODUCT).orderBy(F.col("pair_count").desc(), F.col("partner_id").asc())
    return (
        sides.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(PRODUCT, F.col("rank").cast("int"), "partner_id", F.col("pair_count").cast("bigint"))
    )


def pair_count_histogram(counts: DataFrame) -> DataFrame:
    """How many pairs have each count."""
    return counts.groupBy(F.col("pair_count").cast("bigint").alias("pair_count")).agg(
        F.count(F.lit(1)).cast("bigint").alias("pairs"))


def format_pair_lines(counts: DataFrame) -> DataFrame:
    """The job's result lines: ``'product_a,product_b,pair_count'``."""
    return counts.select(pair_line(F.col("product_a"), F.col("product_b"),
                                   F.col("pair_count")).alias("value"))


def pair_counts_named(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Pair counts with both products' names and departments as stored (NULL when unknown)."""
    catalog = broadcast_if_small(products.select(PRODUCT, "product_name", "department"))
    a = catalog.select(F.col(PRODUCT).alias("product_a"), F.col("product_name").alias("name_a"),
                       F.col("department").alias("department_a"))
    b = catalog.select(F.col(PRODUCT).alias("product_b"), F.col("product_name").alias("name_b"),
                       F.col("department").alias("department_b"))
    return counts.join(a, "product_a", "left").join(b, "product_b", "left").select(
        "product_a", "product_b", "pair_count", "name_a", "department_a", "name_b", "department_b")


def department_pair_counts(counts: DataFrame, products: DataFrame) -> DataFrame:
    """Pair counts rolled up to departments (trimmed, lower case, 'unknown' when missing)."""
    dept = F.lower(F.trim(F.col("department")))
    catalog = broadcast_if_small(products.select(PRODUCT, dept.alias("_d")))
    a = catalog.select(F.col(PRODUCT).alias("product_a"), F.col("_d").alias("_da"))
    b = catalog.select(F.col(PRODUCT).alias("product_b"), F.col("_d").alias("_db"))
    j = counts.join(a, "product_a", "left").join(b, "product_b", "left")
    da = F.coalesce(F.col("_da"), F.lit("unknown"))
    db = F.coalesce(F.col("_db"), F.lit("unknown"))
    return (
        j.groupBy(F.least(da, db).alias("department_a"), F.greatest(da, db).alias("department_b"))
        .agg(F.sum("pair_count").cast("bigint").alias("pair_count"))
    )
