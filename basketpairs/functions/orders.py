"""Expressions over the order header change log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_status(status: Column) -> Column:
    """Status as compared: white space trimmed, lower case, 'canceled' read as 'cancelled'."""
    s = F.lower(F.regexp_replace(status, r"^\s+|\s+$", ""))
    return F.when(s == "canceled", F.lit("cancelled")).otherwise(s)
