"""Results of the feed job, read from the tables it maintains.

Each table holds one partition per committed micro-batch; these readers add
the partitions up.  Figures that an event arriving late can move between
groups (an order's day, an order's product set) are derived here from the
deduplicated events, so late events always land where they belong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.functions.time import utc_date
from basketpairs.operators.measures import top_pairs
from basketpairs.operators.pairs import ORDER, PRODUCT, order_lines, pair_counts
from basketpairs.streaming.feed import tables


def events(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct event once, with its earliest arrival."""
    return spark.read.parquet(tables(root)["events"]).select(
        "event_id", ORDER, PRODUCT, "quantity", "event_time", "first_arrival")


def pair_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bought-together counts of the feed so far (sum of every batch's deltas)."""
    return (spark.read.parquet(tables(root)["pair_deltas"])
            .groupBy("product_a", "product_b")
            .agg(F.sum("pair_count").cast("bigint").alias("pair_count")))


def top_pair_totals(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """The ``top`` pairs of the feed so far."""
    return top_pairs(pair_totals(spark, root), top)


def daily_pair_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pair counts per order day: the UTC date of the order's earliest event.

    An order's day can move when a late event with an earlier time arrives,
    so the day is taken from all of the order's stored events and the pairs
    are counted per order with that day attached.
    """
    ev = events(spark, root)
    days = ev.groupBy(ORDER).agg(utc_date(F.min("event_time")).alias("day"))
    return pair_counts(order_lines(ev), orders=days, carry=["day"]).select(
        "day", "product_a", "product_b", "pair_count")


def hourly_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events and units per product and UTC hour of event time."""
    return (spark.read.parquet(tables(root)["hourly"])
            .groupBy(PRODUCT, "window_start")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("units").cast("bigint").alias("units")))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of first arrival: events, events over 600 s late, largest delay."""
    return (spark.read.parquet(tables(root)["delays"])
            .groupBy("day")
            .agg(F.sum("events").cast("bigint").alias("events"),
                 F.sum("late_events").cast("bigint").alias("late_events"),
                 F.max("max_delay_seconds").cast("bigint").alias("max_delay_seconds")))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per order: events, distinct products, units, first and last event time."""
    return events(spark, root).groupBy(ORDER).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_events"),
        F.countDistinct(PRODUCT).cast("bigint").alias("n_products"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
