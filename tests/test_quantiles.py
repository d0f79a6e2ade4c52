"""Exact quantiles against NumPy, with ties, nulls, tiny groups and one large group."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rare_events.operators.quantiles import exact_quantile


@pytest.mark.parametrize("q", [0.0, 0.5, 0.9, 1.0])
def test_equals_numpy(spark, q):
    rng = np.random.default_rng(3)
    groups = {
        "one": [4.0], "two": [1.0, 2.0], "five": [5.0, 1.0, 4.0, 2.0, 3.0], "ties": [0.0] * 500 + [1.0] * 500,
        "large": rng.lognormal(0, 3, 60_000).tolist(), "infinite": [float("-inf"), 0.0, 1.0, 2.0, float("inf")],
    }
    rows = spark.createDataFrame(
        [(k, v) for k, vs in groups.items() for v in vs] + [("one", None), ("empty", None)], "k string, v double"
    )
    for few in (True, False):
        got = {r["k"]: r["quantile"] for r in exact_quantile(rows, ["k"], F.col("v"), q, few).collect()}
        assert set(got) == set(groups)
        for k, vs in groups.items():
            if k != "infinite" or q in (0.0, 0.5, 1.0):
                assert got[k] == pytest.approx(np.quantile(vs, q) if k != "infinite" else sorted(vs)[int(4 * q)], rel=1e-12)


def test_no_rows(spark):
    assert exact_quantile(spark.createDataFrame([], "v double"), [], F.col("v"), 0.5).count() == 0
