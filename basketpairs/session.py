"""Session helpers: a local session for development and shared folders.

Jobs never pick machine-local folders on their own.  Anything they need to
write outside their declared output (checkpoints, intermediate tables) goes
under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

#: Rows that Python tasks get at a time while a table is stored.
BATCH_ROWS = 1000


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "basketpairs") -> SparkSession:
    """A single-machine session configured like the production one.

    Adaptive execution is on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time; the UI stays off.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` or from the context's checkpoint
    directory; a job that needs one fails clearly when neither is set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Run a block with at most ``most`` rows in an Arrow batch, as wide rows make large batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(most))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str, batch_rows: int = BATCH_ROWS) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder, and read back.

    Cuts the lineage: a lost executor costs a read of the table, not a rerun
    of what produced it.  The table's real size also guides later joins.
    """
    path = fresh_dir(df.sparkSession, name)
    with arrow_rows(df.sparkSession, batch_rows):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
