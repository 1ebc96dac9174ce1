"""Exact distributed positions, running sums and quantiles against plain Python."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from modelyard.operators.ordering import equal_slices, exact_quantiles, running_totals, with_positions


def test_running_totals_match_python_with_groups_and_ties(spark):
    rng = random.Random(3)
    rows = [(g, k, rng.randint(0, 5)) for g in ("a", "b", "c") for k in range(200)]
    df = spark.createDataFrame(rows, "g string, k int, v int").repartition(7)
    got = {(r["g"], r["k"]): r["cum_v"] for r in running_totals(df, [F.col("k")], ["v"], by=["g"]).collect()}
    for g in ("a", "b", "c"):
        acc = 0
        for k in range(200):
            acc += dict(((gg, kk), vv) for gg, kk, vv in rows)[(g, k)]
            assert got[(g, k)] == acc


def test_positions_are_a_permutation_and_follow_the_order(spark):
    # one hot value of the first key holds a third of the rows
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int")
    out = with_positions(df, [F.col("a"), F.col("b")]).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(3000))
    keys = [(r["a"], r["b"]) for r in out]
    assert keys == sorted(keys)


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [(i % 17, i) for i in range(500)]
    a = with_positions(spark.createDataFrame(rows, "x int, y int").repartition(2), [F.col("x"), F.col("y")])
    b = with_positions(spark.createDataFrame(rows, "x int, y int").repartition(11), [F.col("x"), F.col("y")])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_exact_quantiles_match_linear_interpolation(spark):
    rng = np.random.default_rng(5)
    vals = np.round(rng.normal(size=301), 1)
    df = spark.createDataFrame([(float(v),) for v in vals] + [(None,)], "v double")
    got = {r["p"]: r["q"] for r in exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for p, q in got.items():
        assert abs(q - float(np.quantile(vals, p))) < 1e-12


def test_median_of_even_count_is_mean_of_middle_pair(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).collect()[0]["q"] == 2.5


def test_equal_slices_use_integer_boundaries(spark):
    n, k = 9, 3
    df = spark.range(n).select(equal_slices(F.col("id"), n, k).alias("s"))
    assert [r["s"] for r in df.orderBy("s").collect()] == [0, 0, 0, 1, 1, 1, 2, 2, 2]
