"""The trie of shared conversation openings, to plan caching of common prefixes.

Every distinct sequence of first turns is a node.  A node tells how many
conversations start that way, and how many words need not be processed again
if each opening is computed once.

Conversations are put in the order of their paths: the keys of their turns, one
after the other.  The order is cut into shards at splitters taken from a sample.
Only openings of a splitter can have conversations in several shards; they form
the skeleton, which is small and known to every task.  A shard finishes all its
other nodes by itself.  For nodes of the skeleton it gives partial figures, which
are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketpairs.session import stored

#: Bytes of a turn's key in a path.
KEY = 16
#: Turns of distinct conversations in a shard, and the most shards.  Larger corpora get larger shards.
SHARD_TURNS, MOST_SHARDS = 20_000, 20_000
#: Conversations looked at for each splitter, and the most turns of a splitter.
SAMPLES, SPLITTER_TURNS = 16, 64
#: Conversation ids are put together in ranges of ``2**ID_BITS``, so copies travel as few rows.
ID_BITS = 16

_NODE = ("node binary, parent binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, words bigint, ends_sha256 string")
_NO_ENDS = hashlib.sha256().hexdigest()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``path, ids_range, words, n, conv_id, ids``: distinct conversations, with the ids that share them."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * KEY)
    keyed = turns.select("conv_id", F.struct(
        "turn", key.alias("key"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conversations is not None:
        keyed = keyed.unionByName(conversations.select("conv_id", F.lit(None).cast(keyed.schema["turn"].dataType).alias("turn")))
    whole = keyed.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    paths = whole.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.words").alias("words"))
    return paths.groupBy("path", F.expr(f"shiftright(conv_id, {ID_BITS})").alias("ids_range")).agg(
        F.any_value("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))


def splitters(sample: pd.DataFrame, shards: int) -> list[bytes]:
    """Cuts that share the sampled turns out evenly: the fewest first turns that keep two neighbours apart."""
    sample = sample.sort_values("path", ignore_index=True)
    paths, ends = sample["path"].map(bytes).tolist(), sample["turns"].cumsum()
    cuts = set()
    for i in range(1, shards):
        at = int(ends.searchsorted(i * ends.iloc[-1] / shards)) if len(paths) else 0
        if 0 < at and paths[at - 1] != paths[at]:
            same = len(commonprefix([paths[at - 1], paths[at]])) // KEY
            cuts.add(paths[at][:(same + 1) * KEY])
    return sorted(cuts)


def _placed(batches: Iterator[pa.RecordBatch], cuts: list[bytes]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [bisect_right(cuts, path) for path in batch.column("path").to_pylist()]
        yield batch.append_column("shard", pa.array(shards, pa.int32()))


class _Shard:
    """The nodes of one shard, parents before children, from conversations in order of their paths."""

    def __init__(self, skeleton: set[bytes]):
        self.skeleton = skeleton
        self.path, self.line = b"", [0]  # the last path, and its nodes from the root down
        self.node, self.parent, self.depth, self.words = [b"" if b"" in skeleton else None], [None], [0], [0]
        self.first, self.n, self.ends = [None], [0], {}

    def add(self, path: bytes, words: list[int], n: int, first: int, ids: str) -> None:
        same = len(commonprefix([self.path, path])) // KEY
        del self.line[same + 1:]
        for depth in range(same + 1, len(words) + 1):
            parent = self.line[-1]
            # Only below a node of the skeleton can there be another.
            opening = path[:depth * KEY] if self.node[parent] is not None else None
            self.line.append(len(self.n))
            self.node.append(opening if opening in self.skeleton else None)
            self.parent.append(parent)
            self.depth.append(depth)
            self.words.append(words[depth - 1])
            self.first.append(None)
            self.n.append(0)
        self.path, at = path, self.line[-1]
        self.n[at] += n
        self.first[at] = first if self.first[at] is None else min(first, self.first[at])
        if at in self.ends:
            self.ends[at].update(b",")
        self.ends.setdefault(at, hashlib.sha256()).update(ids.encode())

    def rows(self) -> pa.RecordBatch:
        size = len(self.n)
        children, leaves, saved = [0] * size, [0] * size, [0] * size
        for i in range(size - 1, -1, -1):
            parent, whole = self.parent[i], self.node[i] is None
            if whole:
                leaves[i] = leaves[i] or 1
                saved[i] += (self.n[i] - 1) * self.words[i]
            if parent is not None:
                self.n[parent] += self.n[i]
                self.first[parent] = self.first[i] if self.first[parent] is None else min(self.first[i], self.first[parent])
                if whole:
                    children[parent] += 1
                    leaves[parent] += leaves[i]
                    saved[parent] += saved[i]
        above = [None if p is None else self.node[p] for p in self.parent]
        first_above = [None if p is None or self.node[p] is not None else self.first[p] for p in self.parent]
        ends = [self.ends[i].hexdigest() if i in self.ends else _NO_ENDS for i in range(size)]
        long = pa.int64()
        return pa.RecordBatch.from_arrays(
            [pa.array(self.node, pa.binary()), pa.array(above, pa.binary()), pa.array(self.first, long),
             pa.array(self.depth, long), pa.array(first_above, long), pa.array(self.n, long), pa.array(children, long),
             pa.array(leaves, long), pa.array(saved, long), pa.array(self.words, long), pa.array(ends, pa.string())],
            [column.split()[0] for column in _NODE.split(", ")])


def _nodes(batches: Iterator[pa.RecordBatch], cuts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard.  Rows come by shard, path and range of ids."""
    skeleton = {cut[:size] for cut in cuts for size in range(0, len(cut), KEY)}
    now, shard = None, None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("shard", "path", "words", "n", "conv_id", "ids"))
        for number, *row in zip(*columns):
            if number != now:
                if shard:
                    yield shard.rows()
                now, shard = number, _Shard(skeleton)
            shard.add(*row)
    if shard:
        yield shard.rows()


def _joined_skeleton(parts: DataFrame) -> DataFrame:
    """Nodes of the skeleton from their parts in the shards; each also adds to all nodes above it."""
    whole = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"), F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"), F.max("words").alias("words"),
        F.max(F.when(F.col("ends_sha256") != _NO_ENDS, F.col("ends_sha256"))).alias("ends_sha256"))
    above = whole.withColumn("level", F.explode(F.sequence(F.lit(0).cast("bigint"), "depth")))
    own = F.col("level") == F.col("depth")
    return above.groupBy(F.expr(f"substring(node, 1, cast({KEY} * level AS INT))").alias("node")).agg(
        F.min("conv_id").alias("conv_id"), F.max("level").alias("depth"), F.max("n_convs").alias("n_convs"),
        F.sum(F.when(own, F.col("n_children")).when(F.col("level") == F.col("depth") - 1, 1).otherwise(0)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum(F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        F.coalesce(F.max(F.when(own, F.col("ends_sha256"))), F.lit(_NO_ENDS)).alias("ends_sha256")).withColumn(
        "parent", F.expr(f"CASE WHEN depth > 0 THEN substring(node, 1, cast({KEY} * (depth - 1) AS INT)) END"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id`` (the smallest that starts this way), ``depth`` in turns,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (openings below
    that nothing continues), ``saved_tokens`` (words of repeated turns in the
    whole subtree) and ``ends_sha256`` (of the sorted ids that end here, joined by
    commas).  The root is the empty opening; its parent is null.

    Turns go by number, nulls first, equal numbers in a fixed order.  A null role
    or text is empty.  Repeated rows are repeated turns.  Rows without conv_id are
    left out.  ``conversations`` (``conv_id``) may name conversations without
    turns; they belong to the root.  Other columns are ignored; without any
    conversation there are no rows.
    """
    paths = stored(conversation_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = min(MOST_SHARDS, total // shard_turns + 1)
    # Bounded: at most SAMPLES * MOST_SHARDS openings of SPLITTER_TURNS turns.
    sample = paths.orderBy(F.xxhash64("path"), "ids_range").limit(SAMPLES * shards if shards > 1 else 0).select(
        F.substring("path", 1, KEY * SPLITTER_TURNS).alias("path"), (F.size("words") + 1).alias("turns")).toPandas()
    cuts = splitters(sample, shards)
    placed = paths.mapInArrow(partial(_placed, cuts=cuts), f"{paths._jdf.schema().toDDL()}, shard int")
    nodes = stored(placed.repartition("shard").sortWithinPartitions("shard", "path", "ids_range").mapInArrow(
        partial(_nodes, cuts=cuts), _NODE), "trie-nodes")
    skeleton = _joined_skeleton(nodes.where("node IS NOT NULL"))
    columns = ["parent", "parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    every = nodes.where("node IS NULL").select(columns).unionByName(
        skeleton.withColumn("parent_conv_id", F.lit(None).cast("bigint")).select(columns))
    # No larger than the splitters.
    above = F.broadcast(skeleton.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    return every.join(above, "parent", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *columns[4:])
