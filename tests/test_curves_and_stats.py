"""AUC, KS and test statistics: hand-computed cases and brute-force pair counts."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from modelyard.functions.keyed_random import partly_null_uniforms, uniform
from modelyard.operators.curves import auc_of


def test_auc_and_ks_small_case(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1)], "x double, y int")
    row = auc_of(df, "x", "y").collect()[0]
    assert row["auc"] == 0.875 and row["ks"] == 0.5


def test_auc_equals_pair_count_and_is_antisymmetric(spark):
    rng = random.Random(11)
    rows = [(float(rng.randint(0, 20)), rng.randint(0, 1)) for _ in range(300)] + [(None, 1), (5.0, None)]
    df = spark.createDataFrame(rows, "x double, y int")
    pos = [x for x, y in rows if y == 1 and x is not None]
    neg = [x for x, y in rows if y == 0 and x is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    auc = auc_of(df, "x", "y").collect()[0]["auc"]
    assert abs(auc - wins / (len(pos) * len(neg))) < 1e-12
    flipped = auc_of(df.withColumn("x", -F.col("x")), "x", "y").collect()[0]["auc"]
    assert abs(auc + flipped - 1.0) < 1e-12


def test_auc_is_null_for_one_class(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 1)], "x double, y int")
    assert auc_of(df, "x", "y").collect()[0]["auc"] is None


def expected_tau(xs, ys):
    held = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    signs = [((a > c) - (a < c), (b > d) - (b < d)) for (a, b), (c, d) in itertools.combinations(held, 2)]
    free = sum(x != 0 for x, _ in signs) * sum(y != 0 for _, y in signs)
    return sum(x * y for x, y in signs) / math.sqrt(free) if free else None


def test_partly_null_draws_equal_the_single_ones(spark):
    keys = spark.createDataFrame([(5,), (123456789012,), (None,)], "k long")
    single = [F.when(uniform(3, "null", F.lit(i), F.col("k")) >= i / 40, uniform(3, F.lit(i), F.col("k"))) for i in range(20)]
    rows = keys.select(partly_null_uniforms(20, 3, F.col("k")).alias("got"), F.array(*single).alias("want")).collect()
    assert all(r.got == r.want for r in rows) and any(None in r.got for r in rows)
