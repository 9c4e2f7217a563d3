"""Input checks and order-level reports over order lines.

Every report here is a partially aggregated group-by: hot orders and hot
products are combined map-side before anything is shuffled, and no order is
ever collected into one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.pairs import ORDER, PRODUCT, both_ways, order_lines, pair_counts


def order_lines_profile(raw: DataFrame, order_col: str = ORDER,
                        product_col: str = PRODUCT) -> DataFrame:
    """One-row profile of an order line table, to check it before the job runs.

    ``rows, null_order_ids, null_product_ids, orders, products,
    repeated_lines, max_basket, single_line_orders``.
    """
    t = raw.select(F.col(order_col).alias("o"), F.col(product_col).alias("p"))
    def one(df: DataFrame, expr) -> F.Column:
        return df.agg(expr).scalar()

    valid = t.where(F.col("o").isNotNull() & F.col("p").isNotNull())
    per_order = t.where(F.col("o").isNotNull()).groupBy("o").agg(F.count(F.lit(1)).alias("n"))
    per_pair = valid.groupBy("o", "p").agg(F.count(F.lit(1)).alias("n"))
    # Each figure is a scalar subquery: a partially aggregated pass that
    # yields one number, evaluated once and inlined into the one-row result.
    figures = {
        "rows": one(t, F.count(F.lit(1))),
        "null_order_ids": one(t, F.count(F.when(F.col("o").isNull(), 1))),
        "null_product_ids": one(t, F.count(F.when(F.col("p").isNull(), 1))),
        "orders": one(per_order, F.count(F.lit(1))),
        "products": one(t, F.countDistinct("p")),
        "repeated_lines": one(per_pair, F.coalesce(F.sum(F.col("n") - 1), F.lit(0))),
        "max_basket": one(per_order, F.coalesce(F.max("n"), F.lit(0))),
        "single_line_orders": one(per_order, F.count(F.when(F.col("n") == 1, 1))),
    }
    return raw.sparkSession.range(1).select(
        *[value.cast("bigint").alias(name) for name, value in figures.items()])


def order_product_lines(lines: DataFrame) -> DataFrame:
    """``(order_id, product_id, line_count)``: lines per product within each order."""
    return lines.groupBy(ORDER, PRODUCT).agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))


def repeated_order_lines(lines: DataFrame) -> DataFrame:
    """Products on more than one line of the same order; they multiply pair counts."""
    return order_product_lines(lines).where(F.col("line_count") >= 2)


def order_pair_contributions(lines: DataFrame) -> DataFrame:
    """Per order: lines, distinct products and the pair occurrences it adds.

    ``pair_occurrences = (n_lines^2 - sum of m^2) / 2`` over the order's
    product multiplicities ``m``: computed from counts, never by expanding
    the pairs.
    """
    return (
        order_product_lines(lines)
        .groupBy(ORDER)
        .agg(
            F.sum("line_count").alias("n_lines"),
            F.count(F.lit(1)).alias("n_products"),
            F.sum(F.col("line_count") * F.col("line_count")).alias("_sq"),
        )
        .select(
            ORDER,
            F.col("n_lines").cast("bigint"),
            F.col("n_products").cast("bigint"),
            F.expr("(n_lines * n_lines - _sq) div 2").alias("pair_occurrences"),
        )
    )


def basket_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have each number of lines, and the lines they hold."""
    sizes = lines.groupBy(ORDER).agg(F.count(F.lit(1)).alias("n_lines"))
    return (
        sizes.groupBy("n_lines")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(
            F.col("n_lines").cast("bigint"),
            F.col("orders").cast("bigint"),
            (F.col("n_lines") * F.col("orders")).cast("bigint").alias("lines"),
        )
    )


def product_order_counts(lines: DataFrame) -> DataFrame:
    """Per product: lines, distinct orders and the share of all orders holding it."""
    per_pair = lines.groupBy(PRODUCT, ORDER).agg(F.count(F.lit(1)).alias("_n"))
    per_product = per_pair.groupBy(PRODUCT).agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )
    n_orders = lines.agg(F.countDistinct(ORDER)).scalar()
    return per_product.select(
        PRODUCT, "line_count", "order_count",
        (F.col("order_count") / n_orders).cast("double").alias("share"),
    )


def orphan_product_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Product ids on order lines that the catalog does not know."""
    catalog = broadcast_if_small(products.select(PRODUCT).where(F.col(PRODUCT).isNotNull()))
    per_pair = (lines.join(catalog, PRODUCT, "left_anti")
                .groupBy(PRODUCT, ORDER).agg(F.count(F.lit(1)).alias("_n")))
    return per_pair.groupBy(PRODUCT).agg(
        F.sum("_n").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )


def product_skew_report(lines: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` products holding the most lines, their share and partner count.

    ``partner_count`` is the number of distinct other products sharing an
    order with the product, read from the pair table restricted to the
    ``top`` products (a broadcast of ``top`` ids).
    """
    per_product = lines.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("line_count"))
    total = lines.agg(F.count(F.lit(1))).scalar()
    ranked = per_product.orderBy(F.col("line_count").desc(), F.col(PRODUCT).asc()).limit(top)
    ranked = ranked.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("line_count").desc(), F.col(PRODUCT).asc())))
    sides = both_ways(pair_counts(lines, distinct=True), PRODUCT, "partner")
    partners = (sides.join(F.broadcast(ranked.select(PRODUCT)), PRODUCT)
                .groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("partner_count")))
    return (
        ranked.join(partners, PRODUCT, "left")
        .select(
            F.col("rank").cast("int"), PRODUCT,
            F.col("line_count").cast("bigint"),
            (F.col("line_count") / total).cast("double").alias("line_share"),
            F.coalesce(F.col("partner_count"), F.lit(0)).cast("bigint").alias("partner_count"),
        )
    )


__all__ = [
    "basket_size_distribution",
    "order_lines",
    "order_lines_profile",
    "order_pair_contributions",
    "order_product_lines",
    "orphan_product_lines",
    "product_order_counts",
    "product_skew_report",
    "repeated_order_lines",
]
