"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Dimension tables up to this many rows are broadcast to every task.
MAX_BROADCAST_ROWS = 5_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       cache: bool = False) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one cheap pass over the (small, dimension) side.  Beyond the
    limit the join stays a shuffle join, where adaptive execution splits
    skewed partitions of the other side.  With ``cache`` the side is
    persisted (memory and disk) before the count, so a side that is itself an
    aggregate over a large table is computed once for the count and the join;
    leave it off inside loops, where each round's side would stay cached.
    """
    if cache:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
    return F.broadcast(df) if df.count() <= max_rows else df
