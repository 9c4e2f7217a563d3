"""Choosing pairs of products to offer as bundles.

Good bundles suit many orders together, so each one is chosen for the orders
that no earlier bundle suits (greedy maximum coverage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.pairs import ORDER, PRODUCT, pair_counts
from basketpairs.session import stored

#: Pairs whose gains are followed from round to round.
FOLLOWED_PAIRS = 100_000


def select_bundles(lines: DataFrame, rounds: int = 20, followed_pairs: int = FOLLOWED_PAIRS) -> DataFrame:
    """The pairs to offer, best first: ``rank, product_a, product_b, new_orders, covered_orders``.

    Each round takes the pair that suits the most orders not yet suited, ties by
    smaller ids, until ``rounds`` are done or no pair would add an order.

    All pairs are counted once.  The best of them are then followed: a round
    counts the pairs of the newly suited orders alone and takes them off.  Gains
    only fall, so a followed pair that is still ahead of every other pair's first
    count is the best of all.  Only when none is are the remaining orders counted
    anew.
    """
    spark = lines.sparkSession
    open_lines = stored(lines.select(ORDER, PRODUCT).distinct(), "open-lines")
    suited = spark.createDataFrame([], open_lines.select(ORDER).schema)
    chosen: list[tuple[int, int, int, int, int]] = []
    gains, others, fresh = None, 0, False
    while len(chosen) < rounds:
        if gains is None:
            open_lines = stored(open_lines.join(suited, ORDER, "left_anti"), "open-lines") if chosen else open_lines
            suited = suited.limit(0)
            best = stored(pair_counts(open_lines, distinct=True).orderBy(
                F.desc("pair_count"), "product_a", "product_b").limit(followed_pairs), "best-pairs")
            # Bounded by followed_pairs.
            gains = {(r.product_a, r.product_b): r.pair_count for r in best.collect()}
            others = min(gains.values()) if len(gains) == followed_pairs else 0
            products = F.broadcast(best.select(F.explode(F.array("product_a", "product_b")).alias(PRODUCT)).distinct())
            fresh = True
        pair = min(gains, key=lambda p: (-gains[p], p), default=None)
        gain = gains[pair] if pair else 0
        if not fresh and gain <= others and others:
            gains = None
            continue
        if not gain:
            break
        held = open_lines.where(F.col(PRODUCT).isin(*pair)).groupBy(ORDER).count().where("count = 2").select(ORDER)
        new = stored(held.join(suited, ORDER, "left_anti"), "suited-orders")
        suited = suited.unionByName(new)
        chosen.append((len(chosen) + 1, *pair, gain, gain + (chosen[-1][-1] if chosen else 0)))
        if len(chosen) < rounds:
            lost = pair_counts(open_lines.join(products, PRODUCT, "left_semi").join(
                broadcast_if_small(new), ORDER, "left_semi"), distinct=True)
            for r in lost.join(F.broadcast(best.select("product_a", "product_b")), ["product_a", "product_b"]).collect():
                gains[r.product_a, r.product_b] -= r.pair_count
            fresh = False
    return spark.createDataFrame(
        chosen, "rank int, product_a bigint, product_b bigint, new_orders bigint, covered_orders bigint")
