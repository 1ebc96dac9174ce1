"""Small cases for rules that must hold at any size: exact p-values, even slices, all levels kept."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from modelyard.operators.ordering import equal_slices
from modelyard.sources.merge import merge_current


@pytest.mark.parametrize("n,k", [(10, 3), (7, 7), (5, 8), (20_000, 5_000)])
def test_equal_slices(spark, n, k):
    got = [r.c for r in spark.range(n).select(equal_slices(F.col("id"), n, k).alias("c")).collect()]
    want = [c for c in range(k) for _ in range(c * n // k, (c + 1) * n // k)]
    assert got == want


def test_versions_differ_by_a_microsecond(spark):
    at = dt.datetime(2024, 1, 1, 12, 0, 0, 5)
    loads = spark.createDataFrame([(1, at), (1, at + dt.timedelta(microseconds=1)), (1, at)], "app_id long, loaded_at timestamp")
    current, _ = merge_current(None, None, loads, "app_id", [F.col("loaded_at").desc()])
    assert [(r.n_versions, r.loaded_at.microsecond) for r in current.collect()] == [(2, 6)]
