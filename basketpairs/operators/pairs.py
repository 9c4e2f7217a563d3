"""Baskets and bought-together pair counts.

Counting rule: within one order, every two lines whose products ``p < q`` add
one to the pair ``(p, q)``; ``m`` lines of ``p`` and ``n`` lines of ``q`` add
``m * n``.  A product never pairs with itself, and orders with fewer than two
different products add nothing.  With ``distinct=True`` an order adds at most
one to each pair (the once-per-order reading).

Plan shape
----------
Ordinary orders take the cheap path: one shuffle by order, the order's
products collected into a bounded sorted array, the pairs generated in the
same task, and a partially aggregated shuffle by pair.

Hot orders -- orders with more than ``hot_lines`` lines -- would put a
quadratic amount of work into one task.  They are found first with a
partially aggregated count per order (its size is checked before it is
broadcast), then their lines are pre-aggregated to ``(order, product, m)``
and each such order is cut into ``B = ceil(lines / hot_lines)`` blocks by a
hash of the product.  Every block pair ``(lo, hi)`` of an order becomes its
own group, so the order's pairs are generated by ``B * (B + 1) / 2``
independent tasks of bounded size.  Both paths emit weighted pairs that are
summed by one final aggregation.

A few order lines make many pairs, so the partitions that pairs are generated
and summed in go by the number of pairs (``PAIRS_PER_TASK``), not by the size of
the lines.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = "order_id"
PRODUCT = "product_id"

#: Orders with more lines than this are split into blocks of products.
HOT_LINES = 1024
#: Largest number of hot orders whose block counts are broadcast to every task.
MAX_BROADCAST_HOT_ORDERS = 2_000_000
#: Salt width for tagging hot orders when their list is too large to broadcast.
TAG_SALTS = 32
#: About as many pairs are generated, and summed, by one task, which bounds the memory of its counts.
PAIRS_PER_TASK = 4_000_000
#: Copies of a repeated pair that are made at a time.
REPEAT_RUN = 65_536


def order_lines(df: DataFrame, order_col: str = ORDER, product_col: str = PRODUCT,
                keep: Sequence[str] = ()) -> DataFrame:
    """Order lines as ``(order_id, product_id)`` with rows holding a NULL id dropped.

    ``keep`` names further columns to carry along (for example an order's
    month).  Repeated rows stay: they are separate lines.
    """
    cols = [F.col(order_col).cast("bigint").alias(ORDER),
            F.col(product_col).cast("bigint").alias(PRODUCT)]
    cols += [F.col(c) for c in keep]
    return df.select(*cols).where(F.col(ORDER).isNotNull() & F.col(PRODUCT).isNotNull())


def partition_by_order(lines: DataFrame, num_partitions: int = 9,
                       cache: bool = False) -> DataFrame:
    """Hash-partition lines into ``num_partitions`` so an order's lines sit together.

    Rows are unchanged.  Lines without an order belong to no basket, so they
    are spread by product instead of all landing in one partition.  With
    ``cache=True`` the placed lines are kept in memory and on disk for reuse.
    """
    key = F.when(F.col(ORDER).isNotNull(), F.xxhash64(F.col(ORDER))).otherwise(
        F.xxhash64(F.lit("no order"), F.col(PRODUCT)))
    placed = lines.repartition(num_partitions, key)
    return placed.persist() if cache else placed


def baskets(lines: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per order: its products as a sorted list, repeats kept.

    Columns ``order_id, products, n_lines, n_products``.  With
    ``distinct=True`` the list holds each product once.  This materialises a
    whole order in one row, so it is meant for inspection and export of
    ordinary baskets; the pair counts below never need it for hot orders.
    """
    collected = F.collect_set(PRODUCT) if distinct else F.collect_list(PRODUCT)
    return (
        lines.groupBy(ORDER)
        .agg(F.array_sort(collected).alias("products"))
        .select(
            ORDER,
            "products",
            F.size("products").cast("bigint").alias("n_lines"),
            F.size(F.array_distinct("products")).cast("bigint").alias("n_products"),
        )
    )


def both_ways(pairs: DataFrame, first: str, second: str, *keep: str,
             a: str = "product_a", b: str = "product_b") -> DataFrame:
    """Each pair row in both orientations, ``(first, second, *keep)``.

    One explode over the row's two orientations, so whatever computes
    ``pairs`` runs once (a union of two selections would plan it twice).
    """
    both = F.explode(F.array(F.struct(F.col(a).alias(first), F.col(b).alias(second)),
                             F.struct(F.col(b).alias(first), F.col(a).alias(second))))
    return pairs.select(both.alias("_s"), *keep).select("_s.*", *keep)


def _unique(cols: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for c in cols:
        if c not in seen:
            seen.append(c)
    return seen


def hot_orders(lines: DataFrame, order_keys: Sequence[str] = (ORDER,),
               hot_lines: int = HOT_LINES) -> DataFrame:
    """Orders with more than ``hot_lines`` lines and the number of blocks to cut them in."""
    return (
        lines.groupBy(*order_keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > hot_lines)
        .select(*order_keys, F.ceil(F.col("_n") / hot_lines).cast("int").alias("_blocks"))
    )


def tag_hot_orders(lines: DataFrame, hot: DataFrame, n_hot: int, order_keys: list[str],
             max_broadcast: int) -> DataFrame:
    """Attach ``_blocks`` (NULL for ordinary orders) to every line."""
    if n_hot <= max_broadcast:
        return lines.join(F.broadcast(hot), order_keys, "left")
    return _join_salted(lines, hot, order_keys, "left")


def _join_salted(lines: DataFrame, per_order: DataFrame, order_keys: list[str], how: str) -> DataFrame:
    """Join lines to one row per order on (order, salt).

    For lists too large to broadcast: a hot order's lines spread over
    ``TAG_SALTS`` partitions instead of one.
    """
    salted_lines = lines.withColumn("_salt", F.pmod(F.xxhash64(PRODUCT), F.lit(TAG_SALTS)))
    copies = per_order.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(TAG_SALTS - 1))))
    return salted_lines.join(copies, order_keys + ["_salt"], how).drop("_salt")


def _dealt_by_pairs(rows: DataFrame, keys: Sequence[str], n_pairs: float) -> DataFrame:
    """``rows`` in as many partitions as their pairs need, numbered by ``_task``; NULL if one task can make them all."""
    if n_pairs <= PAIRS_PER_TASK:
        return rows.withColumn("_task", F.lit(None).cast("int"))
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_pairs / PAIRS_PER_TASK))
    return rows.withColumn("_task", F.pmod(F.xxhash64(*keys), F.lit(tasks)).cast("int")).repartitionById(tasks, "_task")


def _ordinary_pairs(lines: DataFrame, okeys: list[str], orders: DataFrame | None,
                    carry: list[str], distinct: bool, n_pairs: float, latest: str | None) -> DataFrame:
    item = F.struct(PRODUCT, latest) if latest else F.col(PRODUCT)
    collected = F.collect_set(item) if distinct else F.collect_list(item)
    if orders is None:
        lines = _dealt_by_pairs(lines, okeys, n_pairs)
        okeys = [*okeys, "_task"]
    per_order = lines.groupBy(*okeys).agg(F.array_sort(collected).alias("_items"))
    if orders is not None:
        # One row per order on both sides: joining at basket level keeps a
        # hot order from landing in one join partition with all its lines.
        per_order = _dealt_by_pairs(per_order.join(orders, okeys), okeys, n_pairs)
    # Each element is paired with the elements after it: k*(k-1)/2 rows per
    # order, streamed out without building a quadratic array.
    firsts = per_order.select(*carry, "_task", "_items", F.posexplode("_items").alias("_i", "_x"))
    pairs = firsts.select(
        *carry, "_task", "_x",
        F.explode(F.slice("_items", F.col("_i") + 2, F.size("_items") - F.col("_i") - 1)).alias("_y"),
    )
    a, b = (F.col(f"{side}.{PRODUCT}") if latest else F.col(side) for side in ("_x", "_y"))
    return pairs.where(a < b).select(
        *carry,
        "_task",
        a.alias("product_a"),
        b.alias("product_b"),
        F.lit(1).cast("bigint").alias("weight"),
        *_later(latest),
    )


def _later(latest: str | None) -> list[Column]:
    """The greater value of a pair's two lines, if one is asked for."""
    return [F.greatest(f"_x.{latest}", f"_y.{latest}").alias(latest)] if latest else []


def _hot_pairs(lines: DataFrame, group: list[str], carry: list[str],
               distinct: bool, n_pairs: float, latest: str | None) -> DataFrame:
    mult = F.lit(1).cast("bigint") if distinct else F.count(F.lit(1))
    kept = [latest] if latest else []
    per_product = lines.groupBy(*group, PRODUCT, "_blocks", *kept).agg(mult.alias("_m"))
    blocked = (
        per_product.withColumn("_b", F.pmod(F.xxhash64(PRODUCT), F.col("_blocks")).cast("int"))
        .withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
        .withColumn("_lo", F.least("_b", "_j"))
        .withColumn("_hi", F.greatest("_b", "_j"))
    )
    item = F.struct(F.col(PRODUCT).alias("p"), F.col("_m").alias("m"), *kept)
    cells = _dealt_by_pairs(blocked, [*group, "_lo", "_hi"], n_pairs).groupBy(*group, "_lo", "_hi", "_task").agg(
        F.collect_list(F.when(F.col("_b") == F.col("_lo"), item)).alias("_xs"),
        F.collect_list(F.when(F.col("_b") == F.col("_hi"), item)).alias("_ys"),
    )
    firsts = cells.select(*carry, "_task", "_lo", "_hi", "_xs", "_ys",
                          F.posexplode("_xs").alias("_i", "_x"))
    partners = F.when(
        F.col("_lo") == F.col("_hi"),
        F.slice("_xs", F.col("_i") + 2, F.size("_xs") - F.col("_i") - 1),
    ).otherwise(F.col("_ys"))
    pairs = firsts.select(*carry, "_task", "_x", F.explode(partners).alias("_y"))
    if latest:  # a product has an item for each of its values
        pairs = pairs.where("_x.p != _y.p")
    return pairs.select(
        *carry,
        "_task",
        F.least("_x.p", "_y.p").alias("product_a"),
        F.greatest("_x.p", "_y.p").alias("product_b"),
        (F.col("_x.m") * F.col("_y.m")).cast("bigint").alias("weight"),
        *_later(latest),
    )


def pair_weights(lines: DataFrame, *, order_keys: Sequence[str] = (ORDER,),
                 orders: DataFrame | None = None, carry: Sequence[str] = (),
                 distinct: bool = False, latest: str | None = None, hot_lines: int = HOT_LINES,
                 max_broadcast_hot_orders: int = MAX_BROADCAST_HOT_ORDERS) -> DataFrame:
    """Weighted pair occurrences ``(*carry, product_a, product_b, weight)``, not yet summed.

    ``lines`` holds ``product_id`` and the ``order_keys`` columns that
    identify an order (``("file_name", "order_id")`` when every export file
    is its own job), with no NULL ids.  ``orders``, when given, holds one row
    per order key with order attributes: only orders present in it count,
    and ``carry`` may name its columns (for example a month) as well as order
    keys; they are kept in the output.

    ``latest`` names a further column of the lines.  Each pair gets the greater
    value of its two lines, or NULL if neither has one.

    Runs one small job to find hot orders; everything else is lazy.
    """
    parts = _weighted_parts(lines, order_keys, orders, carry, distinct, latest, hot_lines, max_broadcast_hot_orders)
    return reduce(DataFrame.unionByName, (part for part, _ in parts)).drop("_task")


def _weighted_parts(lines: DataFrame, order_keys: Sequence[str], orders: DataFrame | None, carry: Sequence[str],
                    distinct: bool, latest: str | None, hot_lines: int,
                    max_broadcast_hot_orders: int) -> list[tuple[DataFrame, float]]:
    """The pairs of ordinary orders and those of hot ones, if any, with at most how many there are."""
    if distinct and latest:
        raise ValueError("a pair that counts once per order has no latest line")
    okeys = list(order_keys)
    carry = list(carry)
    n = F.col("_n").cast("double")
    # One row for each hot order, and one for all others together.
    key = F.when(F.col("_n") > hot_lines, F.struct(*okeys)).alias("_key")
    sizes = lines.groupBy(*okeys).agg(F.count(F.lit(1)).alias("_n")).groupBy(key).agg(
        F.max("_n").alias("_n"), F.sum(n * (n - 1) / 2).alias("_pairs"))
    # Kept after counting so the main job reads the small list instead of
    # scanning and aggregating the lines a second time.
    sizes = sizes.persist()
    is_hot = F.col("_key").isNotNull()
    n_hot, hot_pairs, other_pairs = sizes.agg(
        F.count("_key"), F.sum(F.when(is_hot, F.col("_pairs")).otherwise(0)),
        F.sum(F.when(is_hot, 0).otherwise(F.col("_pairs")))).first()
    if n_hot == 0:
        sizes.unpersist()
        return [(_ordinary_pairs(lines, okeys, orders, carry, distinct, other_pairs or 0, latest), other_pairs or 0)]
    hot = sizes.where(is_hot).select("_key.*", F.ceil(F.col("_n") / hot_lines).cast("int").alias("_blocks"))
    tagged = tag_hot_orders(lines, hot, n_hot, okeys, max_broadcast_hot_orders)
    ordinary = _ordinary_pairs(tagged.where(F.col("_blocks").isNull()).drop("_blocks"),
                               okeys, orders, carry, distinct, other_pairs, latest)
    heavy_lines = tagged.where(F.col("_blocks").isNotNull())
    if orders is not None:
        attrs = [c for c in orders.columns if c not in okeys]
        heavy_lines = heavy_lines.drop(*attrs)
        if n_hot <= max_broadcast_hot_orders:
            hot_attrs = F.broadcast(hot.select(*okeys)).join(orders, okeys)
            heavy_lines = heavy_lines.join(F.broadcast(hot_attrs), okeys)
        else:
            heavy_lines = _join_salted(heavy_lines, hot.select(*okeys).join(orders, okeys), okeys, "inner")
    group = _unique(okeys + carry)
    heavy = _hot_pairs(heavy_lines, group, carry, distinct, hot_pairs, latest)
    return [(ordinary, other_pairs), (heavy, hot_pairs)]


def pair_counts(lines: DataFrame, *, distinct: bool = False, order_keys: Sequence[str] = (ORDER,),
                orders: DataFrame | None = None, carry: Sequence[str] = (), latest: str | None = None,
                hot_lines: int = HOT_LINES,
                max_broadcast_hot_orders: int = MAX_BROADCAST_HOT_ORDERS) -> DataFrame:
    """Bought-together counts ``(*carry, product_a, product_b, pair_count)``.

    One row per pair with ``product_a < product_b`` and ``pair_count >= 1``, and
    with ``latest`` for each of its values, as in :func:`pair_weights`.

    A hot pair (a staple product with anything) is combined by the task that makes
    it before it moves.  More pairs than the session's shuffle partitions can hold
    are summed in as many partitions as they need.
    """
    parts = _weighted_parts(lines, order_keys, orders, carry, distinct, latest, hot_lines, max_broadcast_hot_orders)
    keys = [*carry, "product_a", "product_b", *([latest] if latest else [])]
    total = F.sum("weight").cast("bigint")
    needed = math.ceil(sum(n for _, n in parts) / PAIRS_PER_TASK)
    own = needed > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = reduce(DataFrame.unionByName, (
        part.groupBy("_task", *keys).agg(total.alias("weight")) if own and n > PAIRS_PER_TASK else part for part, n in parts))
    if own:
        pairs = pairs.repartition(needed, *keys)
    return pairs.groupBy(*keys).agg(total.alias("pair_count"))


def pair_occurrences(lines: DataFrame, hot_lines: int = HOT_LINES) -> DataFrame:
    """Every unordered pair of lines of one order with different products, as a bag.

    ``(order_id, product_a, product_b)``; ``m`` lines of ``p`` and ``n`` of
    ``q`` give ``m * n`` identical rows.  Hot orders are expanded in blocks
    like :func:`pair_counts`, then their weighted rows are repeated, in runs of
    at most ``REPEAT_RUN`` so that no array grows with a count.
    """
    weighted = pair_weights(lines, carry=[ORDER], hot_lines=hot_lines)
    runs = weighted.withColumn("_from", F.explode(F.expr(f"sequence(1L, weight, {REPEAT_RUN}L)")))
    run = F.least(F.lit(REPEAT_RUN), F.col("weight") - F.col("_from") + 1).cast("int")
    return runs.select(ORDER, "product_a", "product_b",
                       F.explode(F.array_repeat(F.lit(1), run)).alias("_r")).drop("_r")
