"""Frequent product sets and association rules.

Orders are sets of distinct products.  A set is frequent when at least
``min_orders`` orders contain it, by default 1% of all orders rounded up.

Mining uses Spark ML's parallel FP-growth.  Before it runs, every order is
cut down to its frequent single products: a product in fewer than
``min_orders`` orders cannot be in a frequent set, and at most
``lines / min_orders`` products can reach ``min_orders``, so each order's
list is bounded by that number however large the order is.  Rules are then
derived from the frequent sets with joins, using the true order count ``N``
for lift.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.pairs import ORDER, PRODUCT


def default_min_orders(n_orders: int, fraction_percent: int = 1) -> int:
    """``fraction_percent`` % of ``n_orders``, rounded up, in exact integer arithmetic."""
    return max(1, -(-n_orders * fraction_percent // 100))


def frequent_itemsets(lines: DataFrame, min_orders: int | None = None) -> tuple[DataFrame, int]:
    """All frequent sets, singletons included: ``(items, size, order_count)``; and ``N``.

    ``items`` is sorted ascending.  Returns the order count ``N`` as well, as
    the rules need it.
    """
    pairs = lines.select(ORDER, PRODUCT).distinct()
    n_orders = pairs.select(ORDER).distinct().count()
    if min_orders is None:
        min_orders = default_min_orders(n_orders)
    support = pairs.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("_n"))
    frequent = broadcast_if_small(support.where(F.col("_n") >= min_orders).select(PRODUCT), cache=True)
    transactions = (pairs.join(frequent, PRODUCT)
                    .groupBy(ORDER).agg(F.collect_list(PRODUCT).alias("items"))).persist()
    n_tx = transactions.count()
    schema = "items array<bigint>, size int, order_count bigint"
    if n_tx == 0:
        transactions.unpersist()
        return lines.sparkSession.createDataFrame([], schema), n_orders
    # FP-growth keeps sets with count >= ceil(minSupport * n_tx); half an
    # order below the threshold makes that exactly min_orders.
    model = FPGrowth(itemsCol="items", minSupport=(min_orders - 0.5) / n_tx,
                     minConfidence=1.0).fit(transactions)
    found = model.freqItemsets.select(
        F.array_sort("items").cast("array<bigint>").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("order_count"),
    ).where(F.col("order_count") >= min_orders)
    return found, n_orders


def frequent_product_sets(lines: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Frequent sets of two or more products."""
    found, _ = frequent_itemsets(lines, min_orders)
    return found.where(F.col("size") >= 2)


def association_rules(lines: DataFrame, min_orders: int | None = None,
                      min_confidence: float = 0.3) -> DataFrame:
    """Rules 'basket holds X, so add y': ``antecedent, consequent, support_orders, confidence, lift``.

    Every frequent set S of two or more products gives one candidate rule
    per member y, with X = S without y; X is frequent too, so its count
    comes from the same table.  ``lift = confidence * N / count({y})``.
    """
    found, n_orders = frequent_itemsets(lines, min_orders)
    found = found.persist()
    sets = found.where(F.col("size") >= 2)
    heads = sets.select("items", "order_count", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent",
        F.col("order_count").alias("support_orders"))
    bodies = found.select(F.col("items").alias("antecedent"), F.col("order_count").alias("_x"))
    singles = found.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("order_count").alias("_y"))
    rules = heads.join(bodies, "antecedent").join(broadcast_if_small(singles), "consequent")
    conf = F.col("support_orders") / F.col("_x")
    return rules.where(conf >= min_confidence).select(
        "antecedent", F.col("consequent").cast("bigint"), "support_orders",
        conf.cast("double").alias("confidence"),
        (conf * F.lit(n_orders) / F.col("_y")).cast("double").alias("lift"))
