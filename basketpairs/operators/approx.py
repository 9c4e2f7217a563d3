"""Estimates that size or preview the pair job cheaply.

Sketches are Spark's built-in mergeable aggregates (HyperLogLog and
percentile summaries): each task folds its rows into a fixed-size sketch and
only the sketches are shuffled, so neither orders nor pairs are moved to
count distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.measures import top_pairs
from basketpairs.operators.pairs import ORDER, PRODUCT, pair_counts, pair_weights

#: HyperLogLog register bits: 2^14 registers, about 0.8% relative error.
ORDERS_SKETCH_BITS = 14
#: Register bits for the one global distinct-pair sketch (2^18 registers).
PAIRS_SKETCH_BITS = 18


def approx_orders_per_product(lines: DataFrame, lg_k: int = ORDERS_SKETCH_BITS) -> DataFrame:
    """Estimated distinct orders per product, one HyperLogLog sketch per product.

    Small products stay in the sketch's exact list mode, so products with
    few orders get exact counts; a hot product costs one fixed-size sketch
    per task.
    """
    return lines.groupBy(PRODUCT).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ORDER, lg_k)).cast("bigint").alias("est_orders"))


def approx_distinct_pairs(lines: DataFrame, lg_k: int = PAIRS_SKETCH_BITS) -> DataFrame:
    """Estimated number of distinct co-occurring pairs, without shuffling any pair.

    Pairs are generated inside each order's task and folded straight into a
    sketch of their 64-bit pair hash.
    """
    occurrences = pair_weights(lines, distinct=True)
    key = F.xxhash64("product_a", "product_b")
    return occurrences.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("bigint").alias("est_pairs"))


def approx_top_pairs(lines: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` pairs with their counts, ranked by count.

    Counts are exact: the pair aggregation is partial-then-final with
    spilling, so its memory per task is bounded, and the top-k keeps only
    ``top`` rows per task.  ``est_count`` therefore has no error.
    """
    best = top_pairs(pair_counts(lines), top)
    return best.select("rank", "product_a", "product_b", F.col("pair_count").alias("est_count"))


PERCENTILES = (50.0, 90.0, 99.0, 99.9)


def approx_pair_count_percentiles(lines: DataFrame, percentiles=PERCENTILES,
                                  accuracy: int = 100_000) -> DataFrame:
    """Percentiles of the pair counts from a mergeable quantile summary (no global sort).

    ``accuracy`` bounds the rank error by ``1 / accuracy`` of the pairs.
    """
    counts = pair_counts(lines)
    fractions = [p / 100.0 for p in percentiles]
    summary = counts.agg(F.percentile_approx("pair_count", fractions, accuracy).alias("_v"))
    pairs_of = F.arrays_zip(F.array(*[F.lit(float(p)) for p in percentiles]).alias("percentile"),
                            F.col("_v").alias("value"))
    return summary.select(F.explode(pairs_of).alias("_r")).select(
        F.col("_r.percentile").cast("double").alias("percentile"),
        F.col("_r.value").cast("bigint").alias("value"))


def sample_orders(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Keep each distinct order with probability ``fraction``, with all its lines.

    The choice is a hash of the order id and a seed, so it is the same in
    every task and on every retry, and independent between orders.
    """
    buckets = 1_000_000
    keep = F.pmod(F.xxhash64(F.col(ORDER), F.lit(seed)), F.lit(buckets)) < int(fraction * buckets)
    return lines.where(keep)


def sampled_pair_counts(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Pair counts of a random sample of orders, scaled back up by ``1 / fraction``."""
    counts = pair_counts(sample_orders(lines, fraction, seed))
    scale = 1.0 / fraction
    return counts.select("product_a", "product_b",
                         F.round(F.col("pair_count") * scale).cast("bigint").alias("est_count"))
