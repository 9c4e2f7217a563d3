"""Monthly pair counts as they were known at month end, against today's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.functions.orders import normalized_status
from basketpairs.functions.time import utc_month
from basketpairs.operators.pairs import ORDER, pair_weights


def delivery_at_month_end(log: DataFrame) -> DataFrame:
    """``(order_id, month, was_delivered, is_delivered)`` of every order that has a month.

    ``was_delivered`` is judged from what was logged before the order's month was
    over, ``is_delivered`` from everything.  One pass over the log: versions are
    first reduced to the last one of each month in which they were logged, so an
    order has few rows however often it was logged.
    """
    latest = F.max(F.struct("version", normalized_status(F.col("status")).alias("status")))
    by_month = log.groupBy(ORDER, utc_month(F.col("updated_at")).alias("logged")).agg(
        F.min("placed_at").alias("placed_at"), latest.alias("latest"))
    orders = by_month.groupBy(ORDER).agg(
        utc_month(F.min("placed_at")).alias("month"), F.max("latest").alias("now"),
        F.collect_list(F.struct("logged", "latest")).alias("history")).where("month IS NOT NULL")
    known = F.array_max(F.transform(F.filter("history", lambda x: x["logged"] <= F.col("month")), lambda x: x["latest"]))
    delivered = lambda state: F.coalesce(state["status"] == "delivered", F.lit(False))
    return orders.select(ORDER, "month", delivered(known).alias("was_delivered"), delivered(F.col("now")).alias("is_delivered"))


def pair_restatement(lines: DataFrame, log: DataFrame) -> DataFrame:
    """Pairs of delivered orders whose monthly count has changed since the month ended.

    ``(month, product_a, product_b, month_end_count, current_count)``; one of the
    counts may be 0.
    """
    orders = delivery_at_month_end(log).where("was_delivered OR is_delivered")
    weights = pair_weights(lines, orders=orders, carry=["month", "was_delivered", "is_delivered"])
    counted = lambda flag: F.sum(F.when(F.col(flag), F.col("weight")).otherwise(0)).cast("bigint")
    return weights.groupBy("month", "product_a", "product_b").agg(
        counted("was_delivered").alias("month_end_count"), counted("is_delivered").alias("current_count")).where(
        "month_end_count != current_count")
