"""Column functions for ordinal grades 0-4 (retinal image grading)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cut points of continuous grade scores into classes 0..4.
GRADE_BOUNDS = (0.7, 1.5, 2.5, 3.25)
# Sample weight per grade 0..4.
CLASS_WEIGHTS = {0: 1.0, 1: 1.2, 2: 1.1, 3: 1.2, 4: 2.0}
# Weight bonus for wide images (width / height above WIDE_RATIO).
WIDE_BONUS = 1.05
WIDE_RATIO = 1.25
# Extra squared-error factor when a score leaves its true grade's band.
OUT_OF_BAND_FACTOR = 1.3


def score_to_class(score: Column, bounds=GRADE_BOUNDS) -> Column:
    """Number of bounds <= score (a score on a bound takes the higher class); null stays null."""
    cls = sum((F.when(score >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    return F.when(score.isNotNull(), cls).cast("int")


def class_weight(grade: Column, weights=None) -> Column:
    weights = weights or CLASS_WEIGHTS
    m = F.create_map(*[x for k, v in weights.items() for x in (F.lit(k), F.lit(float(v)))])
    return m[grade]


def sample_weight(grade: Column, size_ratio: Column) -> Column:
    """Class weight times the wide-image bonus."""
    bonus = F.when(size_ratio > WIDE_RATIO, F.lit(WIDE_BONUS)).otherwise(F.lit(1.0))
    return class_weight(grade) * bonus


def quadratic_kappa(y: Column, p: Column) -> Column:
    """Aggregate: 1 - E[(y-p)^2] / (E[y^2] + E[p^2] - 2 E[y] E[p]) (Cohen 1968, quadratic)."""
    yd, pd_ = y.cast("double"), p.cast("double")
    den = F.avg(yd * yd) + F.avg(pd_ * pd_) - 2 * F.avg(yd) * F.avg(pd_)
    return F.when(den != 0, 1 - F.avg((yd - pd_) * (yd - pd_)) / den)
