"""Logistic regression for several penalties in one pass a step, against the conditions of its minimum."""

from __future__ import annotations

import numpy as np
import pytest

from modelyard.operators.logistic import fit_ridge_logistic


def test_each_penalty_reaches_its_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 3))
    x[:, 2] = x[:, 0]
    y = (rng.random(400) < 1 / (1 + np.exp(1 - 2 * x[:, 0] + x[:, 1]))).astype(float)
    rows = spark.createDataFrame([(v.tolist(), float(t)) for v, t in zip(x, y)], "x array<double>, y double").repartition(3)
    penalties = [0.01, 1.0, 1000.0]
    weights = fit_ridge_logistic(rows, "x", "y", penalties)
    for w, penalty in zip(weights, penalties):
        error = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1]))) - y
        assert x.T @ error + penalty * w[:-1] == pytest.approx(np.zeros(3), abs=1e-4)
        assert error.sum() == pytest.approx(0, abs=1e-4)


def test_one_class_gives_a_certain_model(spark):
    rows = spark.createDataFrame([([1.0], 1.0), ([2.0], 1.0)], "x array<double>, y double")
    assert fit_ridge_logistic(rows, "x", "y", [1.0]).tolist() == [[0.0, float("inf")]]
