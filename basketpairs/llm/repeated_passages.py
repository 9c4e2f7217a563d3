"""Exact removal of passages that occur more than once in a corpus.

A passage is a string of ``LENGTH`` bytes.  Equal passages are found by sorting
suffixes, as in a suffix array, cut off at that length:

1. Texts are cut into pieces.  A passage belongs to its anchor, the substring of
   ``GRAM`` bytes with the smallest hash.  Neighbouring passages mostly share
   it and form one piece, and equal passages have equal anchors wherever they
   stand.  Pieces whose anchor occurs once in the corpus are done.
2. Equal pieces are merged and counted, then go to tasks by their anchor.
3. Each task sorts the suffixes of its pieces, deep and shallow.  Multikey
   quicksort on eight bytes at a time orders most of them after a few steps.
   Groups that still agree are ordered by blind tries, which only look at the
   positions where suffixes branch.
4. Repeated passages go back to their texts.

An anchor with very many different pieces, such as the edge of a passage that a
third of all texts quote, would fill one task.  Its passages are counted one
by one instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import HashFilter, table
from basketpairs.llm.words import mixed
from basketpairs.session import stored

#: Bytes of a passage, a multiple of eight, and of an anchor.
LENGTH, GRAM = 200, 64
#: Bytes that quicksort looks at before blind tries take over.
SHALLOW = 32
#: Text and pieces that a task works on at a time.
SLICE_BYTES, SORTED_BYTES = 1 << 20, 4 << 20
#: Different pieces of one anchor that a task takes, and the most anchors beyond that.
ANCHOR_PIECES, MOST_HOT = 20_000, 1_000_000
#: The most keys that are joined apart from the rest because they have many copies.
MOST_COPIED = 20_000

_BYTE = np.random.default_rng(20_250_117).integers(1, 2**64, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Which of the passages at ``starts`` occur at least twice, each counting ``copies`` times."""
    words = np.ndarray(len(data), ">u8", np.concatenate((data, np.zeros(8, np.uint8))), 0, (1,))
    found = copies > 1
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for depth in range(0, LENGTH, 8):
        if not len(order):
            return found
        word = words[starts[order] + depth].astype(np.uint64)
        heads = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        if depth < SHALLOW:
            sort = np.lexsort((word, group))
        else:
            # Blind: only the groups that branch here are put in order.
            sizes = np.diff(np.append(heads, len(order)))
            branch = np.repeat(np.logical_or.reduceat(word != np.repeat(word[heads], sizes), heads), sizes)
            sort = np.arange(len(order))
            own = sort[branch]
            sort[branch] = own[np.lexsort((word[own], group[own]))]
        order, word, group = order[sort], word[sort], group[sort]
        new = np.concatenate(([True], (group[1:] != group[:-1]) | (word[1:] != word[:-1])))
        alone = new & np.append(new[1:], True)
        order, group = order[~alone], np.cumsum(new)[~alone]
    found[order] = True
    return found


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    both = []
    for base in (_STEP, pow(_STEP, -1, 2**64)):
        steps = np.full(SLICE_BYTES + LENGTH + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[:-rest], values[rest:]) if rest else values


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Bytes of some texts with their bounds, the first one's row, and where in it they begin."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        start, size = offsets[row], offsets[row + 1] - offsets[row]
        if size > SLICE_BYTES:
            for at in range(0, int(size) - LENGTH + 1, SLICE_BYTES):
                piece = data[start + at:start + min(int(size), at + SLICE_BYTES + LENGTH - 1)]
                yield piece, np.array([0, len(piece)]), row, at
            row += 1
            continue
        end = int(np.searchsorted(offsets, start + SLICE_BYTES, "right")) - 1
        yield data[start:offsets[end]], offsets[row:end + 1] - start, row, 0
        row = end


def _anchored(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all anchors, of each passage's anchor, where passages lie in one text, and running sums."""
    power, inverse = _powers()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * power[:len(raw)], out=sums[1:])
    grams = mixed((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(raw) - GRAM + 1])
    least = _sliding(grams, LENGTH - GRAM + 1, np.minimum)
    inside = np.ones(len(least), bool)
    for end in bounds[1:-1].tolist():
        inside[max(0, end - LENGTH + 1):end] = False
    return grams, least, inside, sums


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the anchors, with 2 for those found several times."""
    for batch in batches:
        for raw, bounds, _, _ in _slices(batch.column("text")):
            if len(raw) < LENGTH:
                continue
            grams, least, inside, _ = _anchored(raw, bounds)
            # A substring is an anchor if no passage around it has only smaller ones.
            edge = np.zeros(LENGTH - GRAM, np.uint64)
            most = _sliding(np.concatenate((edge, np.where(inside, least, 0), edge)), LENGTH - GRAM + 1, np.maximum)
            values, counts = np.unique(grams[(grams == most) & (most > 0)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(np.minimum(counts, 2))], ["anchor", "n"])


_PIECES = "doc_id bigint, text_key bigint, start bigint, anchor bigint, piece bigint, content binary"


def _pieces(batches: Iterator[pa.RecordBatch], anchors) -> Iterator[pa.RecordBatch]:
    """Pieces whose anchor may be repeated.  Only the first of equal ones brings its content."""
    power, inverse = _powers()
    for batch in batches:
        for raw, bounds, row, offset in _slices(batch.column("text")):
            if len(raw) < LENGTH:
                continue
            _, least, inside, sums = _anchored(raw, bounds)
            change = np.concatenate(([True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])))
            # Two texts side by side never share a piece.
            change[bounds[(bounds > 0) & (bounds < len(least))]] = True
            starts = np.flatnonzero(change)
            ends = np.append(starts[1:], len(least)) + LENGTH - 1
            keep = inside[starts] & anchors.value.has(least[starts])
            starts, ends = starts[keep], ends[keep]
            keys = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
            owner = np.searchsorted(bounds, starts, "right") - 1
            first = np.zeros(len(keys), bool)
            first[np.unique(keys, return_index=True)[1]] = True
            whole = raw.tobytes()
            content = [whole[a:b] if f else None for a, b, f in zip(starts.tolist(), ends.tolist(), first.tolist())]
            rows = pa.array(owner + row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(rows), batch.column("text_key").take(rows),
                 pa.array(starts - bounds[owner] + offset, pa.int64()), pa.array(least[starts].view(np.int64)),
                 pa.array(keys.view(np.int64)), pa.array(content, pa.binary())],
                ["doc_id", "text_key", "start", "anchor", "piece", "content"])


_MARKS = "piece bigint, anchor bigint, copies bigint, first int, last int"


def _sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages of each piece, as ranges of their starts.  Rows come by anchor."""
    held, size, last = [], 0, None

    def finished() -> pa.RecordBatch:
        anchors, pieces, copies, contents = zip(*held)
        sizes = np.fromiter(map(len, contents), np.int64, len(contents))
        before, passages = np.cumsum(sizes) - sizes, sizes - LENGTH + 1
        owner = np.repeat(np.arange(len(held)), passages)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
        copies = np.array(copies, np.int64)
        found = repeated_suffixes(np.frombuffer(b"".join(contents), np.uint8), before[owner] + nth, copies[owner])
        found = np.concatenate(([False], found, [False]))
        edge = np.concatenate(([True], owner[1:] != owner[:-1], [True]))
        starts = np.flatnonzero(found[1:] & (edge | ~found[:-1]))
        ends = np.flatnonzero(found[:-1] & (edge | ~found[1:])) - 1
        own = owner[starts]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(pieces)[own]), pa.array(np.array(anchors)[own]), pa.array(copies[own]),
             pa.array(nth[starts], pa.int32()), pa.array(nth[ends], pa.int32())],
            ["piece", "anchor", "copies", "first", "last"])

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "copies", "content"))):
            if size > SORTED_BYTES and row[0] != last:
                yield finished()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[3]), row[0]
    if held:
        yield finished()


def _with_copied_apart(rows: DataFrame, known: DataFrame, keys: list[str], copies: str) -> DataFrame:
    """``rows`` joined with ``known``; keys with very many copies are broadcast, so none fills a task."""
    total = known.agg(F.sum(copies)).first()[0] or 0
    many = F.col(copies) > total // MOST_COPIED  # so there are fewer than MOST_COPIED
    copied = known.where(many)
    hot = F.broadcast(copied.select(keys).distinct())
    return rows.join(F.broadcast(copied), keys).unionByName(rows.join(hot, keys, "left_anti").join(known.where(~many), keys))


def _one_by_one(pieces: DataFrame) -> DataFrame:
    """Repeated passages of pieces whose anchor has too many of them, by counting each passage."""
    at = F.posexplode(F.expr(f"transform(sequence(1, length(content) - {LENGTH - 1}), i -> substring(content, i, {LENGTH}))"))
    passages = pieces.select("piece", "anchor", "copies", at.alias("first", "passage"))
    repeated = stored(passages.groupBy("passage").agg(F.sum("copies").alias("n")).where("n > 1"), "repeated-passages")
    return _with_copied_apart(passages, repeated, ["passage"], "n").select(
        "piece", "anchor", "copies", "first", F.col("first").alias("last"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, spans``: the bytes of each text that lie in a repeated passage.

    ``spans`` are ``start`` and ``end`` (exclusive) in the UTF-8 bytes of ``text``
    and may overlap.  Texts without one have no row.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    anchors = texts.select("text").mapInArrow(_anchors, "anchor bigint, n bigint")
    repeated = HashFilter(stored(anchors.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1"), "anchors"), "anchor")
    found = stored(texts.mapInArrow(partial(_pieces, anchors=spark.sparkContext.broadcast(repeated)), _PIECES), "pieces")

    pieces = stored(found.groupBy("anchor", "piece").agg(
        F.count("*").alias("copies"), F.any_value("content", True).alias("content")), "distinct-pieces")
    most = max(ANCHOR_PIECES, pieces.count() // MOST_HOT)
    hot = F.broadcast(pieces.groupBy("anchor").count().where(F.col("count") > most).select("anchor"))
    by_anchor = pieces.join(hot, "anchor", "left_anti").select("anchor", "piece", "copies", "content")
    marks = by_anchor.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sorted, _MARKS)
    marks = stored(marks.unionByName(_one_by_one(pieces.join(hot, "anchor"))), "repeated")
    spans = _with_copied_apart(found.drop("content"), marks, ["anchor", "piece"], "copies")
    start = F.col("start")
    return spans.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct(
        (start + F.col("first")).alias("start"), (start + F.col("last") + LENGTH).alias("end"))).alias("spans"))


def _stripped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch.column("text").cast(pa.binary()), batch.column("spans")):
            text = text.as_py() or b""
            parts, at, n = [], 0, 0
            for start, end in sorted((x["start"], x["end"]) for x in spans.as_py() or []):
                if start > at or not n:
                    parts.append(text[at:start])
                    n += 1
                at = max(at, end)
            parts.append(text[at:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            removed.append(len(text) - len(kept[-1]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: every text without what occurs more than once.

    A byte goes if some passage of ``LENGTH`` bytes around it starts anywhere else
    as well, in the same text or another, so no copy of it stays.  ``kept`` are the
    other bytes, which may end within a character; ``n_spans`` counts the
    stretches removed.

    A null text is empty, and shorter texts than a passage stay whole.  Repeated
    rows are copies of each other, even with the same doc_id.  Other columns are
    ignored; an empty table gives no rows.
    """
    spans = repeated_spans(docs).withColumnsRenamed({"doc_id": "own_id", "text_key": "own_key"})
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    own = texts["doc_id"].eqNullSafe(spans["own_id"]) & (F.xxhash64(texts["text"]) == spans["own_key"])
    return texts.join(spans, own, "left").select("doc_id", "text", "spans").mapInArrow(
        _stripped, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from each document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    found = without_repeated_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
