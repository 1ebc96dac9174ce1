"""Logistic regression for several penalties at once.

Each step of Newton's method reads the rows once for all penalties.  Tasks return the
gradient and curvature of their rows, whose size depends only on the number of features.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row of ``weights``: loss, gradient and curvature, summed over ``rows`` (x, y)."""
    models, width = weights.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, 1 + width + width * width))
        for batch in batches:
            x = np.column_stack([batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, width - 1),
                                 np.ones(batch.num_rows)])
            y = batch.column(1).to_numpy(zero_copy_only=False)
            for i, w in enumerate(weights):
                z = x @ w
                p = 0.5 * (1 + np.tanh(z / 2))
                total[i, 0] += (np.logaddexp(0, z) - y * z).sum()
                total[i, 1:width + 1] += x.T @ (p - y)
                total[i, width + 1:] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pa.record_batch([pa.array(list(total.ravel()), pa.float64()), pa.array(np.arange(total.size, dtype=np.int32))], names=["v", "k"])

    found = rows.mapInArrow(run, "v double, k int").groupBy("k").agg(F.sum("v").alias("v")).collect()
    total = np.zeros(models * (1 + width + width * width))
    for r in found:
        total[r["k"]] = r["v"]
    total = total.reshape(models, -1)
    return total[:, 0], total[:, 1:width + 1], total[:, width + 1:].reshape(models, width, width)


def fit_ridge_logistic(rows: DataFrame, features: str, label: str, penalties: Sequence[float], tol: float = 1e-10,
                       max_steps: int = 100) -> np.ndarray:
    """Weights per penalty, the intercept last, that minimise the summed log loss + penalty / 2 x squared weights.

    ``features`` is an array of numbers without nulls.  The intercept bears no penalty.  A step that would raise the loss is halved.
    """
    rows = rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    first = rows.agg(F.first(F.size("x")), F.avg("y")).first()
    width = (first[0] or 0) + 1
    ridge = np.outer(penalties, np.append(np.ones(width - 1), 0.0))
    at = np.zeros((len(penalties), width))
    if first[1] is None or first[1] in (0.0, 1.0):
        at[:, -1] = 0.0 if first[1] is None else np.inf if first[1] else -np.inf
        return at
    at[:, -1] = np.log(first[1] / (1 - first[1]))

    def measured(w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        loss, slope, curve = _sums(rows, w)
        return loss + (ridge * w * w).sum(axis=1) / 2, slope + ridge * w, curve + ridge[:, :, None] * np.eye(width)

    loss, slope, curve = measured(at)
    step = -np.stack([np.linalg.lstsq(c, s, rcond=None)[0] for c, s in zip(curve, slope)])
    for _ in range(max_steps):
        tried = measured(at + step)
        better = tried[0] <= loss * (1 + 1e-14)
        gain = np.where(better, loss - tried[0], np.inf)
        at = np.where(better[:, None], at + step, at)
        loss = np.where(better, tried[0], loss)
        newton = -np.stack([np.linalg.lstsq(c, s, rcond=None)[0] for c, s in zip(tried[2], tried[1])])
        step = np.where(better[:, None], newton, step / 2)
        if (gain <= tol * loss).all() or np.abs(step).max() < 1e-12:
            break
    return at


def linear_score(features: str, weights: np.ndarray) -> Column:
    """The weighted sum of an array column, plus the intercept."""
    total = F.lit(float(weights[-1]))
    for i, w in enumerate(weights[:-1]):
        total = total + F.col(features)[i] * F.lit(float(w))
    return total
