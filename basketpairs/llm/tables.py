"""Reading the text tables, and compact filters over 64-bit hashes."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A filter takes 16 bits for each hash, within these bounds (4 KB and 32 MB).
LEAST_BITS, MOST_BITS = 15, 28


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def frugal(task: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[..., Iterator[pa.RecordBatch]]:
    """A task over Arrow batches that returns its free memory to the system at the end.

    Python workers live on between stages.  What they keep to themselves would
    be missing in the next stage, also for the JVM beside them.
    """
    @wraps(task)
    def run(*args, **kwargs) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(*args, **kwargs)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some systems have it
            if trim:
                trim(0)
    return run


class HashFilter:
    """A set of 64-bit hashes as a bitmap that tasks can hold: no false negatives.

    The bitmap is put together by Spark, 64 bits to a row, and is at most
    ``2**MOST_BITS`` bits long, however many hashes there are.  A hash outside
    the set passes with a probability of about its fill; users of the filter
    must be right in spite of that.
    """

    def __init__(self, hashes: DataFrame, column: str):
        count = hashes.count()
        self.bits = min(MOST_BITS, max(LEAST_BITS, (16 * count).bit_length()))
        place = f"`{column}` & {(1 << self.bits) - 1}L"
        words = (hashes.where(F.col(column).isNotNull())
                 .groupBy(F.expr(f"shiftright({place}, 6)").alias("word"))
                 .agg(F.expr(f"bit_or(shiftleft(1L, cast(`{column}` & 63L AS INT)))").alias("bits"))
                 .toArrow())  # 16 bytes a word here; as Python rows they would take over a gigabyte
        self.words = np.zeros(1 << (self.bits - 6), np.uint64)
        for batch in words.to_batches():
            self.words[batch.column("word").to_numpy()] = batch.column("bits").to_numpy().view(np.uint64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """For each unsigned 64-bit hash, whether it may be in the set."""
        place = hashes & np.uint64((1 << self.bits) - 1)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
