"""Splits, folds and resampling, all reproducible per key.

Order-based splits use exact distributed positions (``ordering.with_positions``);
random ones rank rows by a keyed uniform draw, so the same rows are chosen
whatever the partitioning or retries.
"""

from __future__ import annotations

import math
from fractions import Fraction
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.keyed_random import poisson_one, uniform
from modelyard.operators.ordering import with_positions


def ordered_split(df: DataFrame, order_by: Sequence[Column], p: float = 0.7,
                  train: str = "train", holdout: str = "holdout") -> DataFrame:
    """First ceil(p n) rows in ``order_by`` order are train, the rest hold-out (half-open)."""
    ranked = with_positions(df, order_by)
    n = ranked.count()
    cut = int(math.ceil(Fraction(str(p)) * n))
    return ranked.withColumn("split", F.when(F.col("position") < cut, train).otherwise(holdout))


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Exactly round(test_size n) rows held out, chosen by a keyed uniform draw."""
    n = df.count()
    k = round(Fraction(str(test_size)) * n)
    ranked = with_positions(df.withColumn("_u", uniform(seed, F.col(key))), [F.col("_u"), F.col(key)])
    return ranked.withColumn("split", F.when(F.col("position") < k, "holdout").otherwise("train")).drop("_u")


def fold_of_position(position: Column, n: int, k: int) -> Column:
    """Contiguous folds: the first n mod k folds hold floor(n/k)+1 rows, the rest floor(n/k)."""
    q, r = divmod(n, k)
    fold = F.lit(0)
    for f in range(1, k):
        start = f * q + min(f, r)
        fold = fold + F.when(position >= F.lit(start), 1).otherwise(0)
    return fold.cast("int")


def kfold(df: DataFrame, key: str, order_by: Sequence[Column], k: int = 5, shuffle: bool = False,
          repeats: int = 1, seed: int = 42) -> DataFrame:
    """One row per (repeat, row) with its fold; unshuffled folds are contiguous in order."""
    n = df.count()
    parts = []
    for rep in range(repeats):
        if shuffle:
            keyed = df.withColumn("_u", uniform(seed, rep, F.col(key)))
            ranked = with_positions(keyed, [F.col("_u"), F.col(key)]).drop("_u")
        else:
            ranked = with_positions(df, order_by)
        parts.append(ranked.select(F.lit(rep).cast("int").alias("repeat"), "*",
                                   fold_of_position(F.col("position"), n, k).alias("fold")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stratified_kfold(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Within each class, rank rows by a keyed draw and deal them round-robin into k folds."""
    keyed = df.withColumn("_u", uniform(seed, F.col(key)))
    ranked = with_positions(keyed, [F.col("_u"), F.col(key)], by=[label])
    return ranked.withColumn("fold", (F.col("position") % k).cast("int")).drop("_u", "position")


def bootstrap_weights(df: DataFrame, key: str, replicates: int = 10, seed: int = 42) -> DataFrame:
    """Per (replicate, row): how many times the row is drawn, Poisson(1) by keyed inverse CDF."""
    reps = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"))
    return reps.withColumn("weight", poisson_one(seed, F.col("replicate"), F.col(key)))
