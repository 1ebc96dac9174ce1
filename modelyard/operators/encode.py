"""Encoders and fills with separate fit and apply steps.

A fit returns a small mapping DataFrame ``(feature, level, value)`` (or a
one-row table of statistics); applying it is a join or a ``coalesce``, so the
same fitted state scores training and hold-out rows.  Fits use training rows
only.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.longform import numeric_long, string_long
from modelyard.operators.ordering import BROADCAST_ROWS, exact_quantiles, with_positions

# Text that stands for a missing level in label encoding.
MISSING_LEVEL = "-999"


def _attach(df: DataFrame, mapping: DataFrame, on: list[str]) -> DataFrame:
    n = mapping.count()
    return df.join(F.broadcast(mapping) if n <= BROADCAST_ROWS else mapping, on=on, how="left")


# ------------------------------------------------------------------ target encoding

def fit_target_encoding(train: DataFrame, features: Sequence[str], label: str = "target",
                        min_samples_leaf: int = 20, smoothing: float = 1.0) -> tuple[DataFrame, float]:
    """Smoothed level means: prior (1 - w) + mean w, w = 1 / (1 + exp(-(n - min_samples_leaf) / smoothing))."""
    rows = train.filter(F.col(label).isNotNull())
    prior = rows.agg(F.avg(label)).collect()[0][0]
    long = string_long(rows, features, ids=[label]).filter(F.col("value").isNotNull())
    stats = long.groupBy("feature", F.col("value").alias("level")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - F.lit(float(min_samples_leaf))) / F.lit(float(smoothing))))
    prior_lit = F.lit(prior).cast("double")
    mapping = stats.select("feature", "level", (prior_lit * (1 - w) + F.col("mean") * w).alias("value"))
    return mapping, prior


def apply_mapping(df: DataFrame, mapping: DataFrame, features: Sequence[str], suffix: str,
                  default=None, keep: Sequence[str] = ()) -> DataFrame:
    """Replace each feature's level by its mapped value (``default`` for null / unseen)."""
    out = df.select(*keep, *features) if keep else df
    for f in features:
        m = mapping.filter(F.col("feature") == f).select(F.col("level").alias(f"_lvl_{f}"),
                                                         F.col("value").alias(f"{f}{suffix}"))
        out = _attach(out.withColumn(f"_lvl_{f}", F.col(f).cast("string")), m, [f"_lvl_{f}"]).drop(f"_lvl_{f}")
        if default is not None:
            out = out.withColumn(f"{f}{suffix}", F.coalesce(F.col(f"{f}{suffix}"), F.lit(default)))
    return out


# ------------------------------------------------------------------ label encoding

def fit_label_encoding(train: DataFrame, features: Sequence[str], missing: str = MISSING_LEVEL) -> DataFrame:
    """Codes 0..k-1 in sorted (binary) order of the distinct training levels, nulls as ``missing``."""
    long = string_long(train, features).withColumn("value", F.coalesce(F.col("value"), F.lit(missing)))
    levels = long.select("feature", F.col("value").alias("level")).distinct()
    ranked = with_positions(levels, [F.col("level")], by=["feature"])
    return ranked.select("feature", "level", F.col("position").cast("int").alias("value"))


def apply_label_encoding(df: DataFrame, mapping: DataFrame, features: Sequence[str],
                         unseen: str = "error", missing: str = MISSING_LEVEL,
                         keep: Sequence[str] = ()) -> DataFrame:
    """Map levels to codes; an unseen level raises, or becomes null with ``unseen='null'``."""
    filled = df.select(*keep, *[F.coalesce(F.col(f).cast("string"), F.lit(missing)).alias(f) for f in features])
    out = apply_mapping(filled, mapping, features, "_code")
    if unseen == "error":
        bad = out.filter(F.greatest(*[F.col(f"{f}_code").isNull() for f in features])).limit(1).count()
        if bad:
            raise ValueError("a level not seen in training was found")
    return out


# ------------------------------------------------------------------ first-appearance codes

def factorize(df: DataFrame, features: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Code levels by order of first appearance in ``order_by`` order; null gets -1."""
    long = string_long(df, features, ids=list(order_by)).filter(F.col("value").isNotNull())
    first = long.groupBy("feature", F.col("value").alias("level")).agg(
        F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first"))
    ranked = with_positions(first, [F.col("_first")], by=["feature"])
    return ranked.select("feature", "level", F.col("position").cast("int").alias("value"))


# ------------------------------------------------------------------ one-hot

def one_hot_levels(df: DataFrame, feature: str) -> list[str]:
    """Sorted distinct non-null levels (binary order); each one becomes a column name."""
    lv = df.select(F.col(feature).cast("string").alias("l")).filter(F.col("l").isNotNull()).distinct()
    return sorted((r["l"] for r in lv.collect()), key=lambda s: s.encode("utf-8"))


def one_hot(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``<c>_<level>`` indicators for all but the first sorted level, plus ``<c>_nan``."""
    cols = []
    seen: set[str] = {k.lower() for k in keep}
    for f in features:
        levels = one_hot_levels(df, f)
        c = F.col(f).cast("string")
        for lv in levels[1:]:
            name = f"{f}_{lv}"
            # column names resolve case-insensitively: keep them distinct
            k = 1
            while name.lower() in seen:
                name, k = f"{f}_{lv}__{k}", k + 1
            seen.add(name.lower())
            cols.append(F.coalesce((c == F.lit(lv)).cast("int"), F.lit(0)).alias(name))
        cols.append(c.isNull().cast("int").alias(f"{f}_nan"))
    return df.select(*keep, *cols)


# ------------------------------------------------------------------ fills and scaling

def fit_fills(train: DataFrame, features: Sequence[str], method: str = "median",
              value: float | None = None) -> dict[str, float | None]:
    """Per-feature fill from non-null training values: mean, exact median, or a constant."""
    if method == "constant":
        return {f: value for f in features}
    if method == "mean":
        row = train.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in features]).collect()[0]
        return {f: row[f] for f in features}
    if method == "median":
        q = exact_quantiles(numeric_long(train, features), "value", [0.5], by=["feature"]).collect()
        got = {r["feature"]: r["q"] for r in q}
        return {f: got.get(f) for f in features}
    if method == "max_plus_one":
        row = train.agg(*[F.max(F.col(f).cast("double")).alias(f) for f in features]).collect()[0]
        return {f: (row[f] + 1 if row[f] is not None else None) for f in features}
    raise ValueError(f"unknown fill method {method}")


def apply_fills(df: DataFrame, fills: dict[str, float | None], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, *[F.coalesce(F.col(f).cast("double"), F.lit(v).cast("double")).alias(f)
                              for f, v in fills.items()])


def fit_mean_range(train: DataFrame, features: Sequence[str]) -> dict[str, tuple]:
    row = train.agg(*[x for f in features for x in (
        F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.min(F.col(f).cast("double")).alias(f"lo_{f}"),
        F.max(F.col(f).cast("double")).alias(f"hi_{f}"))]).collect()[0]
    return {f: (row[f"m_{f}"], row[f"lo_{f}"], row[f"hi_{f}"]) for f in features}


def apply_mean_range(df: DataFrame, stats: dict[str, tuple], keep: Sequence[str] = ()) -> DataFrame:
    """(x - mean) / (max - min); null when the range is zero or unknown."""
    cols = []
    for f, (m, lo, hi) in stats.items():
        rng = None if lo is None or hi is None else hi - lo
        if rng is None or rng == 0 or m is None:
            cols.append(F.lit(None).cast("double").alias(f))
        else:
            cols.append(((F.col(f).cast("double") - F.lit(m)) / F.lit(rng)).alias(f))
    return df.select(*keep, *cols)


def ceil_share(n: int, p: float) -> int:
    """ceil(p n) computed exactly from the decimal text of ``p`` (0.7 * 10 is 7, not 8)."""
    return int(math.ceil(Fraction(str(p)) * n))
