"""Export lines: the line format, scanning files, validation and quarantine."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from basketpairs import jobs
from basketpairs.operators import pairs

BOM = "\N{BYTE ORDER MARK}"

# (case, file content, parsed rows or None for a file that must be refused)
PARSER_CASES = [
    ("plain", "1,10\n", [(1, 10)]),
    ("crlf", "1,10\r\n", [(1, 10)]),
    ("byte-order mark", BOM + "1,10\n", [(1, 10)]),
    ("signs, leading zero", "+1,-010\n", [(1, -10)]),
    ("extra field", "1,10,x\n", [(1, 10)]),
    ("trailing comma", "1,10,\n", [(1, 10)]),
    ("empty file", "", []),
    ("header", "order_id,product_id\n1,10\n", None),
    ("blank line", "1,10\n\n1,20\n", None),
    ("one field", "1\n", None),
    ("empty product", "1,\n", None),
    ("empty order", ",10\n", None),
    ("padded", "1, 10\n", None),
    ("quoted", '"1","10"\n', None),
    ("decimal", "1,10.0\n", None),
    ("beyond 32 bits", "1,2147483648\n", [(1, 2147483648)]),
    ("beyond 64 bits", "1,9223372036854775808\n", None),
    ("non-ascii digits", "1,\N{ARABIC-INDIC DIGIT ONE}\N{ARABIC-INDIC DIGIT ZERO}\n", None),
    ("bom after line 1", "1,10\n" + BOM + "1,20\n", None),
    ("two carriage returns", "1,10\r\r\n", None),
    ("semicolon", "1;10\n", None),
    ("hexadecimal", "0x1,10\n", None),
]


def raw_of(spark, name, content):
    lines = content.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    rows = [(name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_counts_of_exports_and_table_are_added_in_enough_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pairs, "PAIRS_PER_TASK", 100)
    exported, table = range(60), range(50, 90)
    spark.createDataFrame([("a.csv", p + 1, f"1,{p}") for p in exported], "file_name string, line_no int, line string") \
        .write.parquet(f"{tmp_path}/order_lines_raw.parquet")
    spark.createDataFrame([(1, p) for p in table], "order_id bigint, product_id bigint") \
        .write.parquet(f"{tmp_path}/order_products.parquet")
    counts = jobs.merge_export_counts(spark, str(tmp_path))
    assert counts.rdd.getNumPartitions() >= (1_770 + 780) // 100
    # Both sources have an order 1, but they are two orders.
    assert {tuple(r)[:2]: r[2] for r in counts.collect()} == Counter(
        pair for order in (exported, table) for pair in combinations(order, 2))
