"""Tables that a stream appends to, and from which single keys can be read.

Rows are kept in ``BUCKETS`` partitions by a hash of their key, and within those
by micro-batch.  A micro-batch reads only the buckets of the keys it brings, and
a batch that runs again after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

#: Partitions by key.  A table must keep the number it was begun with.
BUCKETS = 32


def bucket_of(key: str) -> Column:
    """The bucket of a key."""
    return F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(BUCKETS)).cast("int")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written to ``path``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def write_batch(rows: DataFrame, path: str, key: str, batch_id: int) -> None:
    """Store the rows of a micro-batch under their buckets."""
    placed = rows.withColumns({"bucket": bucket_of(key), "batch_id": F.lit(batch_id)})
    (placed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket", "batch_id").parquet(path))


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """Rows that :func:`write_batch` stored for a micro-batch."""
    placed = StructType([*schema, StructField("bucket", IntegerType()), StructField("batch_id", IntegerType())])
    return spark.read.schema(placed).parquet(path).where(F.col("batch_id") == batch_id).drop("bucket", "batch_id")


def read_buckets(spark: SparkSession, path: str, key: str, keys: DataFrame, batch_id: int) -> DataFrame | None:
    """What earlier batches stored in the buckets of ``keys``; None if nothing is stored yet."""
    if not exists(spark, path):
        return None
    # At most BUCKETS numbers.
    touched = [r[0] for r in keys.select(bucket_of(key).alias("bucket")).distinct().collect()]
    old = spark.read.parquet(path).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
    return old.drop("bucket", "batch_id")


def read_keys(spark: SparkSession, path: str, key: str, keys: DataFrame, batch_id: int) -> DataFrame | None:
    """Rows that earlier batches stored for ``keys`` (distinct values in a column named ``key``).

    One read of the buckets that hold them; None if nothing is stored yet.
    """
    old = read_buckets(spark, path, key, keys, batch_id)
    return None if old is None else old.join(keys.select(key), key, "left_semi")
