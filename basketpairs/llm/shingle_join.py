"""Near-duplicate documents by a Jaccard join on word n-grams.

The join works on a token-group matrix.  Documents whose shingle sets resemble
each other are put into groups; a group is known by the union of its members'
shingles.  A set can only be similar to a member of a group if it shares
enough shingles with that union, so only groups that pass this bound are
opened and their members compared one by one.  Every comparison is exact; no
pair of similar texts is lost.

1. Each text becomes the set of its distinct shingles.  Texts with equal sets
   are one set from here on.
2. Sets that share a minimum hash are compared with the most copied set among
   them.  Those links tie large families of near copies together at linear
   cost, and connected sets form the groups, cut into parts of bounded size.
   Where many sets resemble one text without being similar enough to link,
   they form groups as well, and these are also compared within themselves.
3. Similar sets must share a shingle among the first few of each, in any
   fixed order.  Shingles that texts of one batch share, such as those of a
   passage found everywhere, come last in that order, so they bring few groups
   together.  Any order gives the same links.  The matrix holds these first
   shingles, one row for each shingle and group.
4. The number of rows that two groups of different families share bounds the
   overlap of their members.  Groups that may hold similar sets are fetched;
   the exact bound on the union then decides which are opened.

Sets are 64-bit hashes made by numpy inside Spark's tasks; grouping, counting
and joining are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.llm.tables import HashFilter, frugal, table
from basketpairs.llm.words import BETWEEN_SPACES, mixed, word_hashes
from basketpairs.operators.graph import component_roots
from basketpairs.session import stored

#: Default shingle length in words and least similarity in hundredths.
WORDS, SIMILARITY = 5, 80
#: Minimum hashes that bring sets together in step 2.
SEEDS = np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)
#: Sets in a part of a family, on average, and in a part of the sets that merely resemble one text.
GROUP_SETS, LOOSE_SETS = 16, 64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct word n-grams.

    A text of fewer words has its whole sequence as one shingle, and a text
    without words has none.
    """
    place = mixed(np.arange(1, words + 2, dtype=np.uint64)) | np.uint64(1)
    for hashes in word_hashes(texts, BETWEEN_SPACES):
        n = len(hashes)
        if n == 0:
            yield hashes
        elif n < words:
            yield mixed((hashes * place[:n]).sum(keepdims=True) + place[-1:] * np.uint64(n))
        else:
            rolled = hashes[:n - words + 1] * place[0]
            for i in range(1, words):
                rolled = rolled + hashes[i:n - words + 1 + i] * place[i]
            rolled = np.sort(mixed(rolled))
            yield rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]


def _set_id(shingles: np.ndarray) -> int:
    """One number for a set: equal sets have equal numbers."""
    total = mixed(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(keepdims=True) + np.uint64(len(shingles))
    return int(mixed(total).view(np.int64)[0])


def _prefix(n: int, similarity: int) -> int:
    """So many first shingles of a set of n: similar sets share one among them."""
    return n - (similarity * n + 99) // 100 + 1


def _least_met(n: str, m: str, similarity: int) -> Column:
    """A set of n shares more first shingles than this with a similar set of m, if its own end earlier.

    Similar sets have ``similarity / (100 + similarity) * (n + m)`` shingles
    in common, and at most those of n that are not among its first can be met
    later.  Falls with n and rises with m, so it holds for ranges of sizes.
    """
    return F.expr(f"{similarity} * ({n} + {m}) / {100.0 + similarity} - {similarity / 100} * {n} - 0.001")


@frugal
def _sketches(batches, words: int):
    for batch in batches:
        ids, sizes, keys = [], [], []
        for s in shingle_sets(batch.column("text"), words):
            sizes.append(len(s))
            ids.append(_set_id(s) if len(s) else None)
            keys.append([int((s * seed).min().view(np.int64)) for seed in SEEDS] if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
             pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_id", "keys"])


@frugal
def _common_shingles(batches, words: int):
    """Shingles that several texts of a batch share."""
    for batch in batches:
        found = np.sort(np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column("text"), words)]))
        again = found[1:][found[1:] == found[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(again).view(np.int64))], ["shingle"])


@frugal
def _matrix_rows(batches, words: int, similarity: int, common):
    """(set_id, n, shingles): size and first shingles of each set, common ones last."""
    seen: set[int] = set()
    for batch in batches:
        ids, sizes, firsts = [], [], []
        for s in shingle_sets(batch.column("text"), words):
            if len(s) and (key := _set_id(s)) not in seen:
                seen.add(key)
                late = common.value.has(s)
                ids.append(key)
                sizes.append(len(s))
                firsts.append(np.concatenate((s[~late], s[late]))[:_prefix(len(s), similarity)].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))],
            ["set_id", "n", "shingles"])


@frugal
def _full_sets(batches, words: int, wanted):
    """(set_id, shingles) of the texts whose key is wanted."""
    for batch in batches:
        keep = wanted.value.has(batch.column("text_key").to_numpy(zero_copy_only=False).view(np.uint64))
        batch = batch.filter(pa.array(keep))
        found = [s for s in shingle_sets(batch.column("text"), words)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([_set_id(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())],
            ["set_id", "shingles"])


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Common elements of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())


def similar(a: np.ndarray, b: np.ndarray, similarity: int) -> bool:
    """Whether 100 * intersection >= similarity * union."""
    both = _overlap(a, b)
    return 100 * both >= similarity * (len(a) + len(b) - both)


@frugal
def _near_sets(batches, similarity: int):
    """The rows whose sets x and y are at least half as similar as asked, and whether they link."""
    for batch in batches:
        pairs = [(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64))
                 for x, y in zip(batch.column("x"), batch.column("y"))]
        linked = pa.array([similar(x, y, similarity) for x, y in pairs], pa.bool_())
        near = pa.array([similar(x, y, similarity // 2) for x, y in pairs], pa.bool_())
        yield batch.select(["a", "b", "copies"]).append_column("linked", linked).filter(near)


@frugal
def _opened_groups(batches, similarity: int):
    """Links (a, b) between the families that have similar sets in the groups x and y."""
    for batch in batches:
        links: set[tuple[int, int]] = set()
        for groups in zip(batch.column("x"), batch.column("y")):
            xs, ys = ([(family, np.frombuffer(s.as_buffer(), np.uint64)) for family, s in zip(
                g.values.field("family").to_pylist(), g.values.field("shingles"))] for g in groups)
            union = np.unique(np.concatenate([y for _, y in ys]))
            for a, x in xs:
                if 100 * _overlap(x, union) >= similarity * len(x):
                    links.update((a, b) for b, y in ys if a != b and (a, b) not in links and similar(x, y, similarity))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def shingle_components(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Class of similar texts for every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, text_key, n_shingles, component_id, class_key``, one row
    for each row of ``docs``.  Texts link when ``100 * intersection >= similarity *
    union`` of their shingle sets; ``component_id`` is the smallest doc_id
    that links reach.  ``text_key`` is Spark's ``xxhash64`` of the text, and
    ``class_key`` tells classes apart even where doc_ids repeat.

    A null or empty text, or one of white space alone, has no shingles and is
    its own class.  Repeated rows and rows that share a doc_id are kept, each
    with the class of its own text.  Rows without a doc_id take part; a class
    of such rows alone has a null id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    shared = spark.sparkContext.broadcast

    rows = stored(texts.mapInArrow(
        partial(_sketches, words=words),
        "doc_id bigint, text_key bigint, n_shingles bigint, set_id bigint, keys array<bigint>"), "sketches")
    sets = stored(rows.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("text_key").alias("text_key"), F.first("n_shingles").alias("n"), F.count(F.lit(1)).alias("copies"),
        F.first("keys").alias("keys")), "sets")

    def full_sets(wanted: DataFrame) -> DataFrame:
        keys = shared(HashFilter(sets.join(wanted, "set_id", "left_semi"), "text_key"))
        found = texts.mapInArrow(partial(_full_sets, words=words, wanted=keys), "set_id bigint, shingles binary")
        return stored(found.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]), "full-sets")

    # Near copies: sets that share a minimum hash, against the most copied one.
    seeds = sets.select("set_id", "n", "copies", F.posexplode("keys").alias("seed", "key"))
    leaders = seeds.groupBy("seed", "key").agg(
        F.min(F.struct(-F.col("copies"), F.col("set_id"), F.col("n"))).alias("lead"),
        F.count(F.lit(1)).alias("members")).where("members > 1").select(
            "seed", "key", F.col("lead.set_id").alias("b"), F.col("lead.n").alias("m"),
                (-F.col("lead.col1")).alias("lead_copies"))
    pairs = stored(seeds.join(leaders, ["seed", "key"]).where(
        f"set_id != b AND 100 * least(n, m) >= {similarity} * greatest(n, m)").select(
            F.col("set_id").alias("a"), "b", F.col("lead_copies").alias("copies")).distinct(), "pairs")
    members = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
    near = stored(pairs.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").mapInArrow(
        partial(_near_sets, similarity=similarity), "a bigint, b bigint, copies bigint, linked boolean"), "near")
    families = stored(component_roots(near.where("linked").select("a", "b")).toDF("set_id", "family"), "families")

    # Groups: single sets, and in parts of bounded size families and the sets that resemble one text.
    loose = near.where("NOT linked").join(families.select(F.col("set_id").alias("a")), "a", "left_anti").groupBy(
        F.col("a").alias("set_id")).agg(F.min(F.struct(-F.col("copies"), "b")).alias("lead")).select(
            "set_id", F.col("set_id").alias("family"), F.col("lead.b").alias("around"), F.lit(True).alias("mixed"))
    together = families.select(
        "set_id", "family", F.col("family").alias("around"), F.lit(False).alias("mixed")).unionAll(loose)
    parts = together.groupBy("around", "mixed").agg(F.count(F.lit(1)).alias("sets")).where(
        f"NOT mixed OR sets > {GROUP_SETS}").withColumn(
            "parts", F.ceil(F.col("sets") / F.when(F.col("mixed"), LOOSE_SETS).otherwise(GROUP_SETS)))
    grouped = stored(together.join(parts, ["around", "mixed"]).select(
        "set_id", "family", "mixed", F.xxhash64("around", "mixed", F.pmod("set_id", "parts")).alias("group_id")), "grouped")

    def with_groups(df: DataFrame) -> DataFrame:
        """Adds the family and group of each set, and ``kin``: groups of the same kin need no comparison."""
        return df.join(grouped, "set_id", "left").withColumns(
            {"family": F.coalesce("family", "set_id"), "group_id": F.coalesce("group_id", "set_id")}).withColumn(
                "kin", F.when(F.col("mixed"), F.col("group_id")).otherwise(F.col("family")))

    # The matrix: a row for each first shingle and group.
    common = shared(HashFilter(stored(texts.mapInArrow(
        partial(_common_shingles, words=words), "shingle bigint").distinct(), "common", batch_rows=10_000), "shingle"))
    firsts = texts.mapInArrow(partial(_matrix_rows, words=words, similarity=similarity, common=common),
                              "set_id bigint, n bigint, shingles array<bigint>")
    cells = with_groups(firsts).select(F.explode("shingles").alias("shingle"), "group_id", "family", "kin", "n")
    among = Window.partitionBy("shingle")
    matrix = stored(cells.withColumns({"f": F.min("family").over(among), "g": F.max("family").over(among)}).where(
        "f < g").groupBy("shingle", "group_id", "kin").agg(F.min("n").alias("least"), F.max("n").alias("most")),
        "matrix")
    spans = matrix.groupBy("group_id").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.count(F.lit(1)).alias("rows"))
    sides = matrix.select("shingle", "group_id", "kin").join(spans, "group_id")
    enough = F.least(_least_met("most", "least_b", similarity), _least_met("most_b", "least", similarity))
    candidates = stored(
        sides.join(sides.toDF("group_b", "shingle", "kin_b", "least_b", "most_b", "rows_b"), "shingle")
        .where("group_id < group_b AND kin != kin_b")
        .where(f"100 * most >= {similarity} * least_b AND 100 * most_b >= {similarity} * least")
        .where(F.least("rows", "rows_b") > enough)
        .groupBy("group_id", "group_b")
        .agg(F.count(F.lit(1)).alias("met"), F.first(enough).alias("enough")).where("met > enough")
        .select(F.col("group_id").alias("group_a"), "group_b")
        .unionAll(grouped.where("mixed").select("group_id", "group_id").distinct()), "candidates")

    # Candidate groups: bound, then open.
    ids = candidates.select(F.explode(F.array("group_a", "group_b")).alias("group_id")).distinct()
    placed = with_groups(sets.select("set_id")).join(ids, "group_id", "left_semi")
    placed = stored(placed.select("set_id", "group_id", "family"), "placed")
    groups = full_sets(placed.select("set_id")).join(placed, "set_id").groupBy("group_id").agg(
        F.collect_list(F.struct("family", "shingles")).alias("sets"))
    across = candidates.join(groups.toDF("group_a", "x"), "group_a").join(groups.toDF("group_b", "y"), "group_b")
    joined = component_roots(across.mapInArrow(partial(_opened_groups, similarity=similarity), "a bigint, b bigint"))

    found = rows.select("doc_id", "text_key", "n_shingles", "set_id").join(families, "set_id", "left").withColumn(
        "family", F.coalesce("family", "set_id")).join(joined.toDF("family", "root"), "family", "left").withColumn(
            "root", F.coalesce("root", "family"))
    found = stored(found.drop("family", "set_id"), "classes")
    smallest = found.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("size")).where("size > 1").drop("size")
    return found.join(smallest, "root", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("root").alias("class_key"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: four-word shingles, similarity 0.85.

    Returns ``doc_id, n_shingles, component_id``.
    """
    return shingle_components(table(spark, folder, "documents"), words=4, similarity=85).drop(
        "text_key", "class_key")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the smallest doc_id, then text key.

    Documents without words are kept, as they resemble nothing.  Columns may have any names.
    """
    classes = shingle_components(docs)
    first = classes.where("n_shingles > 0").groupBy("class_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first")).select("first.*")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("key"))
    kept = keyed.join(first.toDF("first_id", "first_key"), F.expr("doc_id <=> first_id AND key = first_key"), "left_semi")
    wordless = docs.where(F.coalesce("text", F.lit("")).rlike(r"^[\x20\x09-\x0D]*$"))
    return kept.dropDuplicates(["doc_id", "key"]).select("row.*").unionAll(wordless)
