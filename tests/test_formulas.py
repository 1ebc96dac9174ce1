"""Hand-computed cases for the formulas of the screening, encoding, grading and split operators."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from modelyard.functions.grading import quadratic_kappa, score_to_class
from modelyard.operators import encode
from modelyard.operators.split import kfold
from modelyard.plans.grading import oversample_rows
from modelyard.plans.profiling import dates_to_age_frame, safe_name


def test_target_encoding_blend_and_unseen_level(spark):
    # prior 0.2 over 100 rows; level L has 20 rows with mean 0.5
    rows = [("L", 1)] * 10 + [("L", 0)] * 10 + [("M", 1)] * 10 + [("M", 0)] * 70
    df = spark.createDataFrame(rows, "f string, target int")
    mapping, prior = encode.fit_target_encoding(df, ["f"], min_samples_leaf=20, smoothing=1)
    assert abs(prior - 0.2) < 1e-12
    score = spark.createDataFrame([("L",), ("unseen",), (None,)], "f string")
    got = [r["f_enc"] for r in encode.apply_mapping(score, mapping, ["f"], "_enc", default=prior).orderBy(
        F.col("f").asc_nulls_last()).collect()]
    assert abs(got[0] - 0.35) < 1e-12 and got[1] == prior and got[2] == prior


def test_quadratic_kappa_case(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (2, 2), (3, 4), (4, 3)], "y int, p int")
    assert abs(df.agg(quadratic_kappa(F.col("y"), F.col("p"))).collect()[0][0] - 0.9) < 1e-12


def test_score_to_class_takes_higher_class_on_a_bound(spark):
    df = spark.createDataFrame([(0.69,), (0.7,), (1.5,), (3.25,), (9.0,), (None,)], "s double")
    got = [r[0] for r in df.select(score_to_class(F.col("s"))).collect()]
    assert got == [0, 1, 2, 4, 4, None]


def test_dates_to_age_counts_time_of_day(spark):
    ref = dt.datetime(2024, 1, 2, 0, 0)
    rows = [(1, ref, "2024-01-01 12:00:00", dt.datetime(2024, 1, 2, 12, 0)),
            (2, ref, "unknown", None), (3, ref, "31/12/2023", None)]
    df = spark.createDataFrame(rows, "app_id int, created_at timestamp, birth_date string, employed_since timestamp")
    out = {r["app_id"]: r for r in dates_to_age_frame(df, ["birth_date", "employed_since"]).collect()}
    assert out[1]["converted_birth_date"] == 0 and out[1]["converted_employed_since"] == -1
    assert out[2]["converted_birth_date"] is None and out[3]["converted_birth_date"] == 2


def test_kfold_sizes(spark):
    df = spark.range(11).withColumnRenamed("id", "k")
    sizes = sorted(r["count"] for r in kfold(df, "k", [F.col("k")], k=3).groupBy("fold").count().collect())
    assert sizes == [3, 4, 4]


def test_oversample_more_preset(spark):
    rows = [(f"i{g}", g, 1.0) for g in range(5)]
    df = spark.createDataFrame(rows, "image_id string, diagnosis int, size_ratio double")
    counts = {r["diagnosis"]: r["count"] for r in oversample_rows(df, "more").groupBy("diagnosis").count().collect()}
    assert [counts[g] for g in range(5)] == [2, 3, 2, 4, 4]


def test_safe_names():
    assert safe_name("a.b[0]") == "a_b_0_" and safe_name("x__y") == "x_y" and safe_name("_k") == "_k"
