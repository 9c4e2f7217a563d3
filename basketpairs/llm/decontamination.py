"""Passages of test items in training documents, by a positional inverted index.

1. A window is a run of consecutive words of a test item.  For each window the
   two rarest terms are chosen, by how often the training texts hold them.
2. The index stores where those terms occur in the training texts: term,
   document, position and the words around it.
3. The lists of a window's two terms are moved by the terms' offsets and
   intersected.  What is left starts where the window may start; the words
   around the rarest term decide whether it does.

The index covers every document.  Its size follows the occurrences of rare
terms, not the length of the texts, and a very frequent term is only listed
where a window has nothing rarer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import HashFilter, frugal, table
from basketpairs.llm.words import ALPHANUMERIC, word_hashes
from basketpairs.session import stored

#: Words in a window.
WINDOW = 13
#: A document is contaminated when at least one word in this many lies in a test passage.
ONE_IN = 20


def _short(hashes: np.ndarray) -> np.ndarray:
    """32 bits of each word hash, for comparing the words around a term."""
    return (hashes >> np.uint64(32)).astype(np.uint32)


@frugal
def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(word_hashes(batch.column("text"), ALPHANUMERIC))
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id"), pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
             pa.array([_short(x).tobytes() for x in found], pa.binary())], ["item_id", "terms", "bytes"])


@frugal
def _term_counts(batches: Iterator[pa.RecordBatch], wanted) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x[wanted.value.has(x)] for x in word_hashes(batch.column("text"), ALPHANUMERIC)]
        terms, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([terms.view(np.int64), pa.array(counts, pa.int64())], ["term", "found"])


@frugal
def _postings(batches: Iterator[pa.RecordBatch], wanted, window: int) -> Iterator[pa.RecordBatch]:
    """Each text's number of words and its postings of the wanted terms."""
    reach = np.arange(1 - window, window)
    for batch in batches:
        sizes, terms, places, around = [], [], [], []
        for words in word_hashes(batch.column("text"), ALPHANUMERIC):
            at = np.flatnonzero(wanted.value.has(words))
            sizes.append(len(words))
            terms.append(words[at].view(np.int64))
            places.append(at)
            near = np.pad(_short(words), window - 1)[at[:, None] + (reach + window - 1)] if len(at) else ()
            around.append([x.tobytes() for x in near])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()),
             pa.array(terms, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int64())),
             pa.array(around, pa.list_(pa.binary()))],
            ["doc_id", "row_key", "n_words", "terms", "places", "around"])


def test_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id, window_id, terms, bytes`` for every window of every item.

    An item of fewer words is one window; one without words has none.
    """
    words = stored(items.select("item_id", "text").mapInArrow(
        _item_words, "item_id bigint, terms array<bigint>, bytes binary"), "items").where("size(terms) > 0")
    at = F.explode(F.expr(f"sequence(0, greatest(0, size(terms) - {window}))")).alias("at")
    return words.select("*", at).select(
        "item_id", F.expr(f"slice(terms, at + 1, {window})").alias("terms"),
        F.expr(f"substring(bytes, 4 * at + 1, {4 * window})").alias("bytes")).withColumn(
            "window_id", F.xxhash64("terms"))


def build_index(docs: DataFrame, windows: DataFrame, window: int = WINDOW) -> tuple[DataFrame, DataFrame]:
    """The positional index of ``docs`` for ``windows``, and the windows with the terms to look up.

    Index: ``doc_id, row_key, n_words, terms, places, around``, a row for each
    text.  Windows: ``window_id, bytes, rare`` with the two rarest terms as
    structs of ``found, offset, term``, the rarest first.
    """
    shared = docs.sparkSession.sparkContext.broadcast
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    single = windows.dropDuplicates(["window_id"]).select("window_id", "terms", "bytes")
    terms = single.select("window_id", F.posexplode("terms").alias("offset", "term"))
    counts = texts.mapInArrow(partial(_term_counts, wanted=shared(HashFilter(terms.select("term").distinct(), "term"))),
                              "term bigint, found bigint").groupBy("term").agg(F.sum("found").alias("found"))
    rare = terms.join(counts, "term").groupBy("window_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("found", "offset", "term"))), 1, 2).alias("rare"),
        F.count(F.lit(1)).alias("known"))
    # A window with a term that no text holds cannot occur.
    lookups = stored(single.join(rare, "window_id").where("known = size(terms)").select("window_id", "bytes", "rare"),
                     "lookups")
    wanted = shared(HashFilter(lookups.select(F.explode("rare.term").alias("term")).distinct(), "term"))
    index = texts.mapInArrow(
        partial(_postings, wanted=wanted, window=window),
        "doc_id bigint, row_key bigint, n_words bigint, terms array<bigint>, places array<bigint>, around array<binary>")
    return stored(index, "index"), lookups


def _listed(index: DataFrame) -> DataFrame:
    return index.where("size(terms) > 0").select(
        "row_key", F.explode(F.arrays_zip("terms", "places", "around")).alias("p")).select(
            "row_key", F.col("p.terms").alias("term"), F.col("p.places").alias("place"), F.col("p.around").alias("around"))


def _starts(index: DataFrame, lookups: DataFrame, which: int) -> DataFrame:
    """Where each window starts if its rarest (0) or second rarest (1) term is in place."""
    term = F.expr(f"rare[least({which}, size(rare) - 1)]")
    return _listed(index).join(lookups.withColumn("own", term).withColumn("term", F.col("own.term")), "term").withColumn(
        "start", F.expr("place - own.offset"))


def phrase_matches(index: DataFrame, lookups: DataFrame, window: int = WINDOW) -> DataFrame:
    """``row_key, window_id, start, length``: every exact occurrence of a window, in words."""
    first = _starts(index, lookups, 0).where(
        f"substring(around, 4 * ({window - 1} - own.offset) + 1, octet_length(bytes)) = bytes").select(
            "row_key", "window_id", "start", F.expr("octet_length(bytes) div 4").alias("length"))
    second = _starts(index, lookups, 1).select("row_key", "window_id", "start")
    return first.join(second, ["row_key", "window_id", "start"], "left_semi").distinct()


def proximity_matches(index: DataFrame, lookups: DataFrame, slack: int = 3) -> DataFrame:
    """``row_key, window_id, start, shift``: the two rarest terms of a window within ``slack`` words of their distance.

    Finds reworded passages; ``shift`` is 0 where the distance is exact.
    """
    first = _starts(index, lookups, 0).select("row_key", "window_id", "start")
    second = _starts(index, lookups, 1).select("row_key", "window_id", F.col("start").alias("other"))
    return first.join(second, ["row_key", "window_id"]).withColumn("shift", F.expr("other - start")).where(
        F.abs("shift") <= slack).drop("other").distinct()


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Test passages in every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, row_key, n_words, n_hit, item_ids, contaminated``, one
    row for each row of ``docs``.  A word is hit when it lies in an occurrence
    of a window of ``items`` (``item_id``, ``text``); a document is
    contaminated when it has a hit and at least one word in 20 is hit.

    Null and empty texts have no words and are clean; null or empty items have
    no windows.  Items without an id count for hits but are not listed.
    Repeated rows, ids and items are allowed; other columns are ignored.
    """
    windows = test_windows(items, window)
    index, lookups = build_index(docs, windows, window)
    matches = stored(phrase_matches(index, lookups, window), "matches")
    hits = matches.groupBy("row_key").agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    hits = hits.select("row_key", F.expr("""
        aggregate(spans, named_struct('hit', 0L, 'end', 0L), (a, s) -> named_struct(
            'hit', a.hit + greatest(0L, s.start + s.length - greatest(a.end, s.start)),
            'end', greatest(a.end, s.start + s.length)), a -> a.hit)""").alias("n_hit"))
    listed = matches.select("row_key", "window_id").distinct().join(
        windows.select("window_id", "item_id").where("item_id IS NOT NULL").distinct(), "window_id").groupBy("row_key").agg(
            F.collect_set("item_id").alias("item_ids"))
    return index.select("doc_id", "row_key", "n_words").join(hits, "row_key", "left").join(
        listed, "row_key", "left").select(
            "doc_id", "row_key", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
            F.expr(f"coalesce(n_hit, 0) > 0 AND {ONE_IN} * coalesce(n_hit, 0) >= n_words").alias("contaminated"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the benchmark in every document.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.
    """
    found = contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def without_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold test passages.  Columns may have any names."""
    bad = contamination(docs, items).where("contaminated").select("row_key").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(bad, "row_key", "left_anti").select("row.*")
