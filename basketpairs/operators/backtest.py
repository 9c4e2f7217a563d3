"""Do partner lists foretell later baskets?"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.measures import top_partners
from basketpairs.operators.orders import first_placed
from basketpairs.operators.pairs import ORDER, PRODUCT, both_ways, pair_counts
from basketpairs.session import stored


def partner_list_backtest(lines: DataFrame, log: DataFrame, split: dt.datetime, length: int = 10) -> DataFrame:
    """Partner lists and a best-seller list from orders before ``split``, tried on all later ones.

    One row for each product with a partner: ``product_id, later_orders,
    partner_hits, bestseller_hits``.  Hits add up, over the later orders that hold
    the product, how many different products of its list each holds.  A list
    never names its own product.

    Hits are sums of later pair counts over the few pairs that lists name, so
    baskets are never matched with lists one by one.
    """
    placed = first_placed(log)
    early = F.unix_micros("placed_at") < F.lit(int(split.timestamp()) * 1_000_000)
    before, after = (placed.where(when).select(ORDER) for when in (early, ~early))
    earlier = lines.join(before, ORDER, "left_semi")
    sold = earlier.groupBy(PRODUCT).agg(F.count(F.lit(1)).alias("n"))
    # One more than the list is long, as a product skips itself.
    best = [r[PRODUCT] for r in sold.orderBy(F.desc("n"), PRODUCT).limit(length + 1).collect()]
    partners = stored(top_partners(pair_counts(lines, orders=before), length), "partner-lists")
    products = partners.select(PRODUCT).distinct()
    sellers = F.filter(F.array(*map(F.lit, best)).cast("array<bigint>"), lambda x: x != F.col(PRODUCT))
    named = partners.select(PRODUCT, "partner_id", F.lit(1).alias("partner"), F.lit(0).alias("seller")).unionByName(
        products.select(PRODUCT, F.explode(F.slice(sellers, 1, length)).alias("partner_id"), F.lit(0).alias("partner"),
                        F.lit(1).alias("seller")))
    lists = broadcast_if_small(named.groupBy(PRODUCT, "partner_id").agg(
        F.max("partner").alias("partner"), F.max("seller").alias("seller")), cache=True)
    later = pair_counts(lines, distinct=True, orders=after)
    hits = both_ways(later, PRODUCT, "partner_id", "pair_count").join(lists, [PRODUCT, "partner_id"]).groupBy(PRODUCT).agg(
        F.sum(F.col("pair_count") * F.col("partner")).alias("partner_hits"),
        F.sum(F.col("pair_count") * F.col("seller")).alias("bestseller_hits"))
    held = lines.select(ORDER, PRODUCT).distinct().join(after, ORDER, "left_semi").groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("later_orders"))
    return products.join(held, PRODUCT, "left").join(hits, PRODUCT, "left").select(PRODUCT, *(
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("later_orders", "partner_hits", "bestseller_hits")))
