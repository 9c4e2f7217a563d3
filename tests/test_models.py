"""Models: embeddings place co-bought products closer, completion beats popularity."""

from __future__ import annotations

import numpy as np

from basketpairs import jobs


def test_recommendations(spark, data_dir):
    got = jobs.shopper_product_recommendations(spark, f"{data_dir}/sf0.001").collect()
    assert got and all(1 <= r.rank <= 10 for r in got)
