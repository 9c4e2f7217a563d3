"""Stand-ins for products that are out of stock.

A stand-in is bought with the same things as the product it replaces, but
seldom together with it: tea of another brand, not the honey that goes into it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.operators.joins import broadcast_if_small
from basketpairs.operators.measures import orders_per_product
from basketpairs.operators.pairs import ORDER, PRODUCT, both_ways, pair_counts
from basketpairs.session import stored

#: About as many products of an aisle are compared with as many others at a time.
BLOCK_PRODUCTS = 5000


def product_substitutes(lines: DataFrame, catalog: DataFrame, top: int = 3, min_orders: int = 5,
                        min_shared: int = 5, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """``product_id, rank, substitute_id, similarity``: up to ``top`` stand-ins for each product.

    A product's profile weighs each partner, a product it shares ``min_orders``
    orders with, by ``shared orders / sqrt(orders of the partner)``, so staples that
    go with everything say little.  A stand-in is an active product of the same
    aisle that shares ``min_shared`` partners and meets the product less often than
    chance would have it; ``similarity`` is the cosine of the two profiles.

    Aisles are compared without case and surrounding white space, and a product
    without one has no stand-ins.  Repeated lines change nothing.

    An aisle is cut into blocks of products, and any two blocks are compared in one
    group.  What moves are profiles, one copy for each block of their aisle, and the
    best of each group: two products that share a thousand partners make no row for
    each of them.
    """
    total = lines.agg(F.countDistinct(ORDER)).scalar()
    aisles = catalog.select(PRODUCT, F.lower(F.regexp_replace("aisle", r"^\s+|\s+$", "")).alias("aisle"),
                            F.coalesce("is_active", F.lit(False)).alias("active")).where("aisle IS NOT NULL")
    about = stored(orders_per_product(lines).toDF(PRODUCT, "sold").join(aisles, PRODUCT, "left"), "about")
    sizes = about.groupBy("aisle").agg(F.ceil(F.count(F.lit(1)) / block_products).cast("int").alias("blocks"))
    n_groups = sizes.where("aisle IS NOT NULL").agg(F.sum(F.expr("blocks * (blocks + 1L) / 2"))).first()[0] or 1
    about = about.join(sizes, "aisle", "left").select(
        PRODUCT, "sold", "aisle", "active", "blocks", F.pmod(F.xxhash64(PRODUCT), "blocks").cast("int").alias("block"))
    known = broadcast_if_small(about)

    pairs = pair_counts(lines, distinct=True)
    for side in "ab":
        pairs = pairs.join(known.select(F.col(PRODUCT).alias(f"product_{side}"), F.col("sold").alias(f"sold_{side}"),
                                        F.col("aisle").alias(f"aisle_{side}"), F.col("block").alias(f"block_{side}")),
                           f"product_{side}")
    met, chance = (F.col(a).cast("decimal(19,0)") * b.cast("decimal(19,0)") for a, b in (
        ("pair_count", F.lit(total)), ("sold_a", F.col("sold_b"))))
    # Of the other pairs, only those within an aisle that meet too often are needed.
    too_often = (F.col("aisle_a") == F.col("aisle_b")) & (met >= chance)
    pairs = stored(pairs.select(
        "product_a", "product_b", "pair_count", F.when(too_often, F.col("aisle_a")).alias("aisle"),
        F.least("block_a", "block_b").alias("low"), F.greatest("block_a", "block_b").alias("high")).where(
            (F.col("pair_count") >= min_orders) | F.col("aisle").isNotNull()), "shared-orders")

    partners = both_ways(pairs.where(F.col("pair_count") >= min_orders), PRODUCT, "partner", "pair_count")
    weight = F.col("pair_count") / F.sqrt("sold")
    profiles = partners.join(known.select(F.col(PRODUCT).alias("partner"), "sold"), "partner").groupBy(PRODUCT).agg(
        F.collect_list("partner").alias("partners"), F.collect_list(weight).alias("weights")).where(
            F.size("partners") >= min_shared)
    profiles = stored(profiles.join(known.where("aisle IS NOT NULL").drop("sold"), PRODUCT), "profiles")

    group = ["aisle", "low", "high"]
    tasks = min(int(n_groups), 16 * lines.sparkSession.sparkContext.defaultParallelism)
    copies = profiles.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))).select(
        "aisle", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", PRODUCT, "active", "partners", "weights")
    too_often = pairs.where("aisle IS NOT NULL").select(*group, "product_a", "product_b")
    found = copies.repartition(tasks, *group).groupBy(*group).cogroup(
        too_often.repartition(tasks, *group).groupBy(*group)).applyInPandas(
            lambda rows, met: _best_of_group(rows, met, top, min_shared),
            f"{PRODUCT} bigint, substitute_id bigint, similarity double")
    best = Window.partitionBy(PRODUCT).orderBy(F.desc("similarity"), "substitute_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        PRODUCT, "rank", "substitute_id", "similarity")


def _best_of_group(rows: pd.DataFrame, met: pd.DataFrame, top: int, min_shared: int) -> pd.DataFrame:
    """The best stand-ins that two blocks of products have for each other, or one block for itself."""
    blocks = [block.reset_index(drop=True) for _, block in rows.sort_values(PRODUCT).groupby("block")]
    too_often = np.concatenate([met[["product_a", "product_b"]], met[["product_b", "product_a"]]])
    same = len(rows) > 0 and rows["low"].iloc[0] == rows["high"].iloc[0]
    sides = [blocks * 2] if same else [blocks, blocks[::-1]] if len(blocks) == 2 else []
    found = [row for first, second in sides for row in _best(first, second, too_often, top, min_shared)]
    return pd.DataFrame(found, columns=[PRODUCT, "substitute_id", "similarity"])


def _entries(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Product number, partner and weight of all profiles; each profile has length 1."""
    weights = [w / np.sqrt(w @ w) for w in block["weights"]]
    return np.repeat(np.arange(len(block)), block["weights"].map(len)), np.concatenate([*block["partners"]]), np.concatenate(weights)


def _best(first: pd.DataFrame, second: pd.DataFrame, too_often: np.ndarray, top: int,
          min_shared: int) -> Iterator[tuple[int, int, float]]:
    """For each product of ``first`` its ``top`` stand-ins in ``second``, which is in order of ids."""
    owner, partner, weight = _entries(second)
    order = np.argsort(partner, kind="stable")
    owner, partner, weight = owner[order], partner[order], weight[order]
    mine, wanted, share = _entries(first)
    start = np.searchsorted(partner, wanted)
    count = np.searchsorted(partner, wanted, side="right") - start
    ends = np.searchsorted(mine, np.arange(len(first) + 1))
    ids, inactive = second[PRODUCT].to_numpy(), ~second["active"].to_numpy(dtype=bool)
    too_often = too_often[np.isin(too_often[:, 1], ids)]
    too_often = too_often[np.argsort(too_often[:, 0], kind="stable")]
    for i, product in enumerate(first[PRODUCT]):
        part = slice(ends[i], ends[i + 1])
        n = count[part]
        at = np.repeat(start[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        alike = np.round(np.bincount(owner[at], np.repeat(share[part], n) * weight[at], len(ids)), 6)
        alike[inactive | (np.bincount(owner[at], minlength=len(ids)) < min_shared) | (ids == product)] = -1
        a, b = np.searchsorted(too_often[:, 0], [product, product + 1])
        alike[np.searchsorted(ids, too_often[a:b, 1])] = -1
        for _ in range(top):
            best = alike.argmax()  # the smallest id of equals
            if alike[best] < 0:
                break
            yield product, ids[best], alike[best]
            alike[best] = -1
