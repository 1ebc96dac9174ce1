"""Class-count curves: AUC, KS and ROC from one aggregated table.

Rows are first reduced to ``(group..., value, pos, neg)`` (map-side combined),
then the exact running sums of ``ordering.running_totals`` give, per value, the
positives and negatives at or below it.  With ``P`` and ``N`` the class sizes:

* AUC = sum(pos * (neg_below + neg / 2)) / (P * N), i.e. P(x_pos > x_neg) plus
  half the ties, over all positive-negative pairs;
* KS = max |cum_pos / P - cum_neg / N|.

Products are taken in double precision so billions of rows cannot overflow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.operators.ordering import BROADCAST_ROWS, running_totals


def join_group_totals(rows: DataFrame, totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Attach per-group totals; the ungrouped case joins a one-row table on a constant key."""
    by = list(by)
    if by:
        n = totals.count()
        return rows.join(F.broadcast(totals) if n <= BROADCAST_ROWS else totals, on=by, how="inner")
    return (rows.withColumn("_g", F.lit(0))
            .join(F.broadcast(totals.withColumn("_g", F.lit(0))), on="_g", how="inner")
            .drop("_g"))


def class_counts(df: DataFrame, value: str | Column, label: str | Column,
                 by: Sequence[str] = (), weight: str | Column | None = None,
                 positive: int = 1) -> DataFrame:
    """``by..., value, pos, neg`` over rows with a non-null label (value may be null)."""
    v = F.col(value) if isinstance(value, str) else value
    y = F.col(label) if isinstance(label, str) else label
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    rows = df.filter(y.isNotNull()).select(*by, v.alias("value"), y.alias("_y"), w.alias("_w"))
    return rows.groupBy(*by, "value").agg(
        F.sum(F.when(F.col("_y") == positive, F.col("_w")).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("_y") != positive, F.col("_w")).otherwise(0)).cast("long").alias("neg"),
    )


def cumulate(counts: DataFrame, by: Sequence[str] = (), descending: bool = False) -> DataFrame:
    """Add inclusive ``cum_pos`` / ``cum_neg`` in value order (nulls dropped)."""
    order = F.col("value").desc() if descending else F.col("value").asc()
    rows = counts.filter(F.col("value").isNotNull())
    return running_totals(rows, [order], ["pos", "neg"], by=by)


def auc_ks(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``by..., n_pos, n_neg, auc, ks`` over non-null values; null when a class is empty."""
    by = list(by)
    cum = cumulate(counts, by)
    per_value = cum.select(
        *by, "pos", "neg", "cum_pos", "cum_neg",
        (F.col("pos").cast("double") * (F.col("cum_neg") - F.col("neg") * 0.5)).alias("_wins"),
    )
    # class sizes are the last running sums (counts are non-negative), so the totals
    # come from the checkpointed cumulation instead of a second pass over ``counts``
    totals = cum.groupBy(*by).agg(F.max("cum_pos").alias("n_pos"), F.max("cum_neg").alias("n_neg"))
    joined = join_group_totals(per_value, totals, by)
    agg = joined.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"), F.first("n_neg").alias("n_neg"),
        F.sum("_wins").alias("_wins"),
        F.max(F.abs(F.try_divide(F.col("cum_pos"), F.col("n_pos"))
                    - F.try_divide(F.col("cum_neg"), F.col("n_neg")))).alias("_ks"),
    )
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *by, F.col("n_pos").cast("long").alias("n_pos"), F.col("n_neg").cast("long").alias("n_neg"),
        F.when(defined, F.col("_wins") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"),
        F.when(defined, F.col("_ks")).alias("ks"),
    )


def auc_of(df: DataFrame, value: str | Column, label: str | Column, by: Sequence[str] = (),
           weight: str | Column | None = None) -> DataFrame:
    """AUC and KS of ``value`` against a 0/1 ``label`` per group."""
    return auc_ks(class_counts(df, value, label, by=by, weight=weight), by=by)


def roc_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One ROC point per distinct value, thresholds descending: ``score >= threshold``."""
    by = list(by)
    cum = cumulate(counts, by, descending=True)
    totals = cum.groupBy(*by).agg(F.max("cum_pos").alias("n_pos"), F.max("cum_neg").alias("n_neg"))
    joined = join_group_totals(cum, totals, by)
    return joined.select(
        *by, F.col("value").alias("threshold"),
        F.try_divide(F.col("cum_neg"), F.col("n_neg")).alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("n_pos")).alias("tpr"),
    )
