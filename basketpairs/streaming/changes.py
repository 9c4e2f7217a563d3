"""What each day's arrivals add to the bought-together counts of the feed.

Copies of the counts elsewhere stay current by adding the published changes,
without a full reload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.functions.time import utc_date
from basketpairs.operators.pairs import order_lines, pair_weights
from basketpairs.streaming import feed


def day_pairs(fresh: DataFrame, old: DataFrame | None) -> DataFrame:
    """Pairs with a new event, each with the day on which its later event arrived, not yet summed.

    Stored events have no day here: their pairs with each other are published already.
    """
    lines = order_lines(fresh.withColumn("arrival_date", utc_date(F.col("first_arrival"))), keep=["arrival_date"])
    if old is not None:
        lines = lines.unionByName(order_lines(old).withColumn("arrival_date", F.lit(None).cast("date")))
    return pair_weights(lines, latest="arrival_date").where("arrival_date IS NOT NULL")


def added_pairs(fresh: DataFrame, old: DataFrame | None) -> DataFrame:
    """``(arrival_date, product_a, product_b, added)`` of new events, with what was stored of their orders."""
    return day_pairs(fresh, old).groupBy("arrival_date", "product_a", "product_b").agg(F.sum("weight").alias("added"))


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Append what a micro-batch adds to the table of changes."""
    with feed.new_events(spark, batch, batch_id, root) as (fresh, old):
        feed.write_by_batch(added_pairs(fresh, old).withColumn("batch_id", F.lit(batch_id)), f"{root}/changes")


def run_changes(spark: SparkSession, feed_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Publish the changes of every file now in the feed; restartable from the checkpoint."""
    feed.run_feed(spark, feed_dir, root, max_files_per_trigger, process_batch)


def published_changes(spark: SparkSession, root: str) -> DataFrame:
    """``(arrival_date, product_a, product_b, added)``: the changes of all micro-batches by day."""
    return spark.read.parquet(f"{root}/changes").groupBy("arrival_date", "product_a", "product_b").agg(
        F.sum("added").alias("added"))
