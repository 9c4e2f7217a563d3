"""How the vocabulary of each source differs from the other sources of its language.

An audit for mixed corpora: which sources write alike, and which words set a
source apart.  A source's terms get shares in parts per thousand million,
smoothed so that a missing term has a small share as well; the distance of two
sources is the sum of the differences of their shares over all terms.

The distances come from a sparse matrix product by rows.  The counts are held
by term: for each term, the sources that use it.  A source runs through its own
terms and adds to one number for each peer, so no pair of entries is ever
written out.  Peers that lack a term differ by their baseline share, which is
added for whole sources at once and taken back where both use the term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from basketpairs.llm.tables import table
from basketpairs.session import stored

#: Documents of a language that must hold a term, and terms reported for each source.
LEAST_DOCUMENTS, TOP_TERMS = 30, 50
#: Added to every count, and what shares are parts of.
SMOOTHING, WHOLE = 5, 1_000_000_000
#: Counts that one task holds at a time: distinct terms while counting, matrix entries after.
HELD_TERMS, SLICE_ENTRIES = 200_000, 2_000_000
#: Long texts are split into words this many bytes at a time.
PIECE_BYTES = 1 << 20

#: Letters and everything beyond ASCII make terms; only A to Z change case.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _words(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, as lists of bounded size."""
    raw = text.encode().translate(_TERM_BYTES)
    start = 0
    while len(raw) - start > PIECE_BYTES:
        end = raw.rfind(b" ", start, start + PIECE_BYTES)
        end = end if end >= 0 else raw.find(b" ", start + PIECE_BYTES)
        if end < 0:
            break
        yield raw[start:end].split()
        start = end + 1
    yield raw[start:].split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by source, summed within the task."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def finished() -> pa.RecordBatch:
        keys = [(lang, source, term) for (lang, source), terms in counts.items() for term in terms]
        langs, sources, terms = zip(*keys)
        return pa.RecordBatch.from_arrays(
            [pa.array(langs, pa.string()), pa.array(sources, pa.string()),
             pa.array(terms, pa.binary()).cast(pa.string()),
             pa.array([n for terms in counts.values() for n in terms.values()], pa.int64()),
             pa.array([docs[lang, source][term] for lang, source, term in keys], pa.int64())],
            ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            group, seen = (lang.as_py(), source.as_py()), {b""}
            for words in _words(text.as_py()):
                counts[group].update(words)
                seen.update(words)
            counts[group][b""] += 0  # lists the source even if it has no terms
            docs[group].update(seen)
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield finished()
                counts.clear()
                docs.clear()
    if counts:
        yield finished()


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: how often and in how many documents each source uses a term.

    A term is a run of letters or characters beyond ASCII.  Null texts, languages and
    sources are read as ''.  Each source has one more row with the term '' and
    n = 0, so that a source without terms is known too.
    """
    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    parts = texts.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, as a whole number; exact for counts of any size."""
    part = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE)
    return F.when(terms > 0, 1 + F.call_function("div", part, total + SMOOTHING * terms)).otherwise(0).cast("bigint")


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the given ranges, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _distance_to(points: np.ndarray, first: np.ndarray, ends: np.ndarray, keys: np.ndarray,
                 sums: np.ndarray, value: int) -> np.ndarray:
    """For each source, the sum of ``abs(value - share)`` over its own terms.

    ``keys`` are all shares in order within each source, ``sums`` their running sums.
    """
    middle = np.searchsorted(keys, points + value)
    low, high = sums[middle] - sums[first], sums[ends] - sums[middle]
    return value * (middle - first) - low + high - value * (ends - middle)


def _accumulated(slice_: pa.Table) -> pa.Table:
    """Distances of all sources of one language over one slice of the terms.

    Rows without a term give each source's number and its share of a missing term.
    """
    source, term, share = (slice_.column(c).to_numpy() for c in ("number", "term_key", "share"))
    given = slice_.column("has_term").to_numpy(zero_copy_only=False)
    base = np.zeros(int((~given).sum()), np.int64)
    base[source[~given]] = share[~given]
    source, term, share = source[given], term[given], share[given]
    term, n_terms = np.unique(term, return_inverse=True)[1], len(np.unique(term))
    peers = np.arange(len(base))

    # By source, with shares in order, for the sums over whole sources.
    points = peers << 32
    keys = np.sort((source << 32) + share)
    sums = np.concatenate(([0], np.cumsum(keys & 0xFFFFFFFF)))
    first, ends = np.searchsorted(keys, points), np.searchsorted(keys, points + (1 << 32))
    # By term: who uses it.
    by_term = np.argsort(term, kind="stable")
    users, shares = source[by_term], share[by_term]
    term_starts = np.searchsorted(term[by_term], np.arange(n_terms + 1))
    by_source = np.argsort(source, kind="stable")
    own_starts = np.searchsorted(source[by_source], np.arange(len(base) + 1))

    rows = []
    for i in peers:
        own = by_source[own_starts[i]:own_starts[i + 1]]
        apart = np.abs(base[i] - base)
        # As if the two shared no term: peers' terms against our baseline and the reverse.
        total = _distance_to(points, first, ends, keys, sums, int(base[i])) + (n_terms - (ends - first) - len(own)) * apart
        mine = np.sort(share[own])
        before = np.concatenate(([0], np.cumsum(mine)))
        cut = np.searchsorted(mine, base)
        total += base * cut - before[cut] + (before[-1] - before[cut]) - base * (len(mine) - cut)
        # Shared terms: put the true difference in place of the two with a baseline.
        found = _runs(term_starts[term[own]], term_starts[term[own] + 1])
        ours = np.repeat(share[own], term_starts[term[own] + 1] - term_starts[term[own]])
        peer, theirs = users[found], shares[found]
        np.add.at(total, peer, np.abs(ours - theirs) - np.abs(base[i] - theirs) - np.abs(ours - base[peer]) + apart[peer])
        rows.append(total)
    lang = slice_.column("lang")[0]
    return pa.table({"lang": pa.array([lang.as_py()] * len(base), pa.string()), "number": pa.array(peers, pa.int32()),
                     "distances": pa.array(rows, pa.list_(pa.int64()))})


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of ``docs`` (``lang, source, text``).

    ``part`` is 'pair', with every other source of the language and its
    distance, or 'term', with the terms that the source uses more than its
    language does, at most ``top_terms``.  Terms in fewer than ``least_documents``
    documents of the language are left out.  Ranks go by value, then by item.

    Null texts, languages and sources are read as ''; repeated rows are separate
    documents; other columns are ignored; an empty table gives no rows.  A
    language without enough terms has distances of 0.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = stored(counts.where("term != ''").groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).drop("docs"), "kept-terms")
    # One row for each language.
    langs = kept.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    used = stored(counts.where("term != ''").drop("docs").join(kept, ["lang", "term"]), "used-terms")
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    none = F.lit(0).cast("bigint")
    sources = stored(counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(
        langs, "lang", "left").select(
        "lang", "source", *(F.coalesce(c, none).alias(c) for c in ("total", "lang_total", "terms"))).withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1), "sources")

    shares = used.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    slices = max(1, -(-used.count() // SLICE_ENTRIES))
    key = F.xxhash64("term")
    entries = shares.select("lang", F.pmod(key, F.lit(slices)).alias("slice"), F.col("number").cast("bigint").alias("number"),
                            key.alias("term_key"), "share", F.lit(True).alias("has_term"))
    baselines = sources.select("lang", F.explode(F.sequence(none, F.lit(slices - 1).cast("bigint"))).alias("slice"),
                               F.col("number").cast("bigint").alias("number"), none.alias("term_key"),
                               _share(none, F.col("total"), F.col("terms")).alias("share"), F.lit(False).alias("has_term"))
    distances = entries.unionByName(baselines).groupBy("lang", "slice").applyInArrow(
        _accumulated, "lang string, number int, distances array<bigint>").select(
        "lang", "number", F.posexplode("distances").alias("peer", "value")).where("number != peer").groupBy(
        "lang", "number", "peer").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "number", "source")
    pairs = distances.join(names, ["lang", "number"]).join(
        names.select("lang", F.col("number").alias("peer"), F.col("source").alias("item")), ["lang", "peer"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value")

    usual = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                          (F.col("share") - usual).alias("value")).where("value > 0")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", F.row_number().over(best).alias("rank")]
    return pairs.select(columns).unionByName(terms.select(columns).where(F.col("rank") <= top_terms))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Distances and telling terms of every source in the table ``documents``."""
    return source_divergence(table(spark, folder, "documents"))
