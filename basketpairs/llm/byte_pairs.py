"""Byte-level BPE over a corpus: every distinct word is encoded once.

1. Texts are split into pre-tokens.  A block of texts keeps its distinct words
   and, for each text, the positions of those words.
2. The blocks' words meet in a shuffle by word.  Each distinct word of the
   corpus is encoded once there, however many blocks hold it.
3. The token ids go back to their blocks, and each text is put together again
   by position.

Decoding looks every id up in the table of token bytes.  Token ids are stored
as little-endian unsigned 32-bit integers in one binary value for each text,
the form that training shards use.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketpairs.llm.tables import frugal, table

#: How texts are split before the merges.  White space is Unicode's.
SPLIT = (r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Characters of text in a block, at least one text, and texts that travel in one row.
BLOCK_CHARS, ROW_TEXTS = 16_000_000, 200
RANKS_FILE = "byte_bpe_50k.tiktoken"

_BLOCKS = "block bigint, part int, data binary, doc_ids array<bigint>, sizes array<int>, pieces binary"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: token bytes to id.  Read through Spark, one line for each token."""
    lines = spark.read.text(path).where("value != ''").toPandas()["value"]
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)}


class _Places(dict):
    """Numbers words in order of first appearance."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


def _batch(**columns: list) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    kinds = {"block": pa.int64(), "part": pa.int32(), "data": pa.binary(), "doc_ids": pa.list_(pa.int64()),
             "sizes": pa.list_(pa.int32()), "pieces": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns.get(c, [None] * n), kind) for c, kind in kinds.items()], list(kinds))


def _packed(values: list, places) -> bytes:
    """Words or their codes with their places in a block, compressed for the shuffle."""
    batch = pa.RecordBatch.from_arrays([pa.array(values), pa.array(places, pa.int32()) if isinstance(places, list) else places], ["values", "places"])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpacked(data: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(data.as_buffer()).read_next_batch()


@frugal
def _blocks(batches: Iterator[pa.RecordBatch], parts: int, words: bool) -> Iterator[pa.RecordBatch]:
    """Rows of each block: its distinct words by part of the corpus vocabulary, or its texts as word places.

    A block goes by the number of its first row.  Its most frequent words have
    the lowest places, which keeps the texts small on their way.
    """
    split = regex.compile(SPLIT).findall
    block, chars, seen, held = None, 0, _Places(), []

    def finished() -> Iterator[pa.RecordBatch]:
        numbers = np.concatenate([found for _, found in held])
        by_count = np.argsort(-np.bincount(numbers, minlength=len(seen)), kind="stable")
        if words:
            names, by_part = list(seen), {}
            for place, number in enumerate(by_count.tolist()):
                mine = by_part.setdefault(crc32(names[number].encode()) % parts, ([], []))
                mine[0].append(names[number])
                mine[1].append(place)
            yield _batch(block=[block] * len(by_part), part=list(by_part), data=[_packed(*x) for x in by_part.values()])
            return
        places = np.empty(len(seen), np.uint32)
        places[by_count] = np.arange(len(seen), dtype=np.uint32)
        for at in range(0, len(held), ROW_TEXTS):
            some = held[at:at + ROW_TEXTS]
            found = places[np.concatenate([x for _, x in some])]
            planes = np.ascontiguousarray(found.view(np.uint8).reshape(-1, 4).T).tobytes()
            yield _batch(block=[block], doc_ids=[[x for x, _ in some]], sizes=[[len(x) for _, x in some]],
                         pieces=[pa.compress(planes, "zstd", asbytes=True) if planes else b""])

    for batch in batches:
        for row, doc_id, text in zip(batch.column("row").to_pylist(), batch.column("doc_id").to_pylist(),
                                     batch.column("text")):
            text = text.as_py() or ""
            if block is None or chars + len(text) > BLOCK_CHARS:
                if held:
                    yield from finished()
                block, chars, seen, held = row, 0, _Places(), []
            chars += len(text)
            held.append((doc_id, np.fromiter(map(seen.__getitem__, split(text)), np.uint32)))
    if held:
        yield from finished()


@frugal
def _encoded_words(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Token ids of each block's words.  Rows come by part, so a word is encoded once."""
    encode = tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=ranks.value,
                               special_tokens={}).encode_ordinary
    part, known = None, {}
    for batch in batches:
        for block, now, data in zip(*(batch.column(c) for c in ("block", "part", "data"))):
            if now != part:
                part, known = now, {}
            words, codes = _unpacked(data), []
            for word in words.column("values").to_pylist():
                if (code := known.get(word)) is None:
                    code = known[word] = np.array(encode(word), "<u4").tobytes()
                codes.append(code)
            yield _batch(block=[block.as_py()], part=[now.as_py()], data=[_packed(codes, words.column("places"))])


def _gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at starts, one after the other."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(total)]


@frugal
def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as token ids.  Rows come by block, its words before its texts."""
    block, known, table_of = None, [], None
    for batch in batches:
        ids, tokens = [], []
        for i, (now, part) in enumerate(zip(batch.column("block").to_pylist(), batch.column("part").to_pylist())):
            if now != block:
                block, known, table_of = now, [], None
            if part is not None:
                own = _unpacked(batch.column("data")[i])
                known.append((own.column("places").to_numpy(), own.column("values")))
                continue
            if table_of is None and known:
                places = np.concatenate([x[0] for x in known] or [np.empty(0, np.int32)])
                codes = [c for x in known for c in x[1].to_pylist()]
                lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
                starts, sizes = np.empty_like(lengths), np.empty_like(lengths)
                starts[places], sizes[places] = np.cumsum(lengths) - lengths, lengths
                table_of, known = (np.frombuffer(b"".join(codes), "<u4"), starts, sizes), []
            counts = batch.column("sizes")[i].values.to_numpy()
            ids += batch.column("doc_ids")[i].as_py()
            if table_of is None or not counts.any():
                tokens += [b""] * len(counts)
                continue
            planes = pa.decompress(batch.column("pieces")[i].as_buffer(), 4 * int(counts.sum()), "zstd", asbytes=True)
            found = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()
            values, starts, sizes = table_of
            whole = _gather(values, starts[found], sizes[found]).tobytes()
            ends = 4 * np.concatenate(([0], np.cumsum(sizes[found])))[np.concatenate(([0], np.cumsum(counts)))]
            tokens += [whole[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())]
            if len(tokens) >= ROW_TEXTS:
                yield _tokenised(ids, tokens)
                ids, tokens = [], []
        yield _tokenised(ids, tokens)


def _tokenised(ids: list[int | None], tokens: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(tokens, pa.binary())], ["doc_id", "token_ids"])


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids`` for every row of ``docs`` (``doc_id``, ``text``).

    Special tokens are ordinary text.  A null or empty text has no tokens (an
    empty binary).  Repeated rows and ids stay as they are; other columns are
    ignored.  The vocabulary is sent to every task, as its size is fixed.
    ``docs`` is read twice and must hold the same rows in the same order each
    time, as a stored table does.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    shared = spark.sparkContext.broadcast(ranks)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words = texts.mapInArrow(partial(_blocks, parts=parts, words=True), _BLOCKS)
    coded = words.repartition("part").sortWithinPartitions("part").mapInArrow(
        partial(_encoded_words, ranks=shared), _BLOCKS)
    placed = texts.mapInArrow(partial(_blocks, parts=parts, words=False), _BLOCKS)
    return coded.unionAll(placed).repartition("block").sortWithinPartitions(
        "block", F.col("part").asc_nulls_last()).mapInArrow(_assembled, "doc_id bigint, token_ids binary")


@frugal
def _decoded(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    tokens = [b""] * (max(ranks.value.values(), default=-1) + 1)
    for token, rank in ranks.value.items():
        tokens[rank] = token
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    starts, values = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(tokens), np.uint8)
    for whole in batches:
        for at in range(0, whole.num_rows, ROW_TEXTS):
            batch, texts = whole.slice(at, ROW_TEXTS), []
            for ids in batch.column("token_ids"):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                texts.append(_gather(values, starts[ids], sizes[ids]).tobytes())
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (``doc_id, token_ids``) with the bytes of its tokens in ``decoded``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    return encoded.select("doc_id", "token_ids").mapInArrow(
        partial(_decoded, ranks=shared), "doc_id bigint, token_ids binary, decoded binary")


def ranks_path(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return f"file://{os.path.join(folder or os.environ['TOKENIZER_DIR'], RANKS_FILE)}"


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round trip of every document through the tokenizer.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    ranks = read_ranks(spark, ranks_path())
    both = decode(encode(table(spark, folder, "documents"), ranks), ranks)
    return both.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
