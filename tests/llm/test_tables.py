"""Compact filters over hashes."""

import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from basketpairs.llm.tables import HashFilter


def test_filter_is_read_without_a_python_object_for_each_word(spark):
    hashes = spark.range(300_000).select(F.xxhash64("id").alias("h"))
    known = hashes.where("h % 100 = 0").toPandas()["h"].to_numpy(np.int64).view(np.uint64)
    tracemalloc.start()
    try:
        found = HashFilter(hashes, "h")
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found.has(known).all()
    assert most < 8 * found.words.nbytes
