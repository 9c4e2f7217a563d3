"""Further products for live orders, while their lines arrive.

What past orders held together is worked out once.  Each micro-batch then
proposes products anew for the orders it touches.  Its proposals replace the
earlier ones of those orders, so a product that the order now holds is no longer
proposed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.measures import orders_per_product
from basketpairs.operators.pairs import ORDER, PRODUCT, both_ways, order_lines, pair_counts
from basketpairs.streaming import feed, store

#: Products proposed for an order, and past orders that must hold a pair.
PROPOSED, MIN_ORDERS = 5, 20


def companions(lines: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """``(product_id, place, suggested_id, score)``: what past orders with a product also held, best first.

    ``score`` is the share of the product's orders that held the other one.
    """
    both = pair_counts(lines, distinct=True).where(F.col("pair_count") >= min_orders)
    rates = both_ways(both, PRODUCT, "suggested_id", "pair_count").join(
        broadcast_if_small(orders_per_product(lines), cache=True), PRODUCT).withColumn(
        "score", F.col("pair_count") / F.col("orders"))
    best = Window.partitionBy(PRODUCT).orderBy(F.desc("score"), "suggested_id")
    return rates.select(PRODUCT, F.row_number().over(best).alias("place"), "suggested_id", "score")


def proposals(held: DataFrame, known: DataFrame, proposed: int = PROPOSED) -> DataFrame:
    """``(order_id, rank, suggested_id, score)`` for orders that hold ``(order_id, product_id)``.

    A product's score is its best over all products of the order, ties by smaller
    id.  Of each product's companions only the first few can be proposed: as many
    as are wanted and as the order holds already.
    """
    sizes = held.groupBy(ORDER).agg(F.count(F.lit(1)).alias("size"))
    most = sizes.agg(F.max("size")).first()[0] or 0
    near = broadcast_if_small(known.where(F.col("place") <= proposed + most))
    found = held.join(sizes, ORDER).join(near, PRODUCT).where(F.col("place") <= proposed + F.col("size")).groupBy(
        ORDER, "suggested_id").agg(F.max("score").alias("score"))
    new = found.join(held.withColumnRenamed(PRODUCT, "suggested_id"), [ORDER, "suggested_id"], "left_anti")
    best = Window.partitionBy(ORDER).orderBy(F.desc("score"), "suggested_id")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= proposed).select(
        ORDER, "rank", "suggested_id", "score")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, known: DataFrame) -> None:
    """Propose products anew for every order that the micro-batch touches."""
    with feed.new_events(spark, batch, batch_id, root) as (fresh, old):
        lines = order_lines(fresh if old is None else fresh.unionByName(old))
        touched = fresh.select(ORDER).distinct()
        # An order without proposals has a row too, which replaces its earlier ones.
        rows = touched.join(proposals(lines.distinct(), known), ORDER, "left")
        store.write_batch(rows, f"{root}/suggestions", ORDER, batch_id)


def run_suggestions(spark: SparkSession, feed_dir: str, root: str, lines: DataFrame,
                    max_files_per_trigger: int | None = None) -> None:
    """Keep the proposals under ``root`` up to date with the feed; ``lines`` are past order lines.

    What past orders held together is stored on the first run and used until the
    root is given up, so a restart goes on with the same scores.
    """
    path = f"{root}/companions"
    if not store.exists(spark, f"{path}/_SUCCESS"):
        companions(lines).write.mode("overwrite").parquet(path)
    known = spark.read.parquet(path)
    feed.run_feed(spark, feed_dir, root, max_files_per_trigger, partial(process_batch, known=known))


def current_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """``(order_id, rank, suggested_id, score)`` as last proposed for each order."""
    rows = spark.read.parquet(f"{root}/suggestions")
    last = rows.groupBy(ORDER).agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, [ORDER, "batch_id"]).where("rank IS NOT NULL").select(ORDER, "rank", "suggested_id", "score")
