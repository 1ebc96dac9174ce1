"""Exact ranks, positions, running sums and quantiles at cluster scale.

A plain ``Window.orderBy`` (or ``Window.partitionBy(feature).orderBy(value)``)
puts a whole table or a whole column into one task.  Here the rows are instead
range-partitioned on the full sort key, running sums are taken inside each
range, and the totals of the earlier ranges are added back from a small table
(at most one row per range and group).  Range boundaries only decide balance, so
results are exact; a hot key value is split across ranges by the later sort
columns.  The locally summed table is checkpointed so that both branches read
the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.session import materialize

# Largest offsets table broadcast to the running-sum join; beyond it a shuffle join is used.
BROADCAST_ROWS = 2_000_000


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _as_cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def running_totals(df: DataFrame, order_by: Sequence[str | Column], sums: Sequence[str],
                   by: Sequence[str] = (), prefix: str = "cum_",
                   num_partitions: int | None = None, maxima: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums ``prefix + c`` of ``sums`` within ``by`` in ``order_by`` order.

    ``maxima`` names columns whose running maximum is added in the same way.

    ``order_by`` must make the order total within each group (ties would be summed
    in an arbitrary order).  ``by`` columns must not be null-sensitive keys.
    """
    n = num_partitions or _partitions(df)
    by = list(by)
    order_cols = _as_cols(order_by)
    ranged = df.repartitionByRange(n, *[F.col(b) for b in by], *order_cols)
    ranged = ranged.withColumn("_range", F.spark_partition_id())
    w_local = (Window.partitionBy(*by, "_range").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select("*", *[F.sum(c).over(w_local).alias(f"_loc_{c}") for c in sums],
                          *[F.max(c).over(w_local).alias(f"_loc_{c}") for c in maxima])
    local = materialize(local)

    totals = local.groupBy(*by, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums],
                                                *[F.max(c).alias(f"_tot_{c}") for c in maxima])
    w_prev = (Window.partitionBy(*by).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *by, "_range",
        *[F.coalesce(F.sum(f"_tot_{c}").over(w_prev), F.lit(0)).alias(f"_off_{c}") for c in sums],
        *[F.max(f"_tot_{c}").over(w_prev).alias(f"_off_{c}") for c in maxima],
    )
    offsets = materialize(offsets)
    rows = offsets.count()
    joined = local.join(_broadcast_if_small(offsets, rows), on=[*by, "_range"], how="inner")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"{prefix}{c}") for c in sums],
        *[F.greatest(f"_off_{c}", f"_loc_{c}").alias(f"{prefix}{c}") for c in maxima],
    )
    return out


def with_positions(df: DataFrame, order_by: Sequence[str | Column], by: Sequence[str] = (),
                   name: str = "position") -> DataFrame:
    """0-based position of each row in ``order_by`` order (within ``by`` groups)."""
    tagged = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(tagged, order_by, ["_one"], by=by, prefix="_cum")
    return out.withColumn(name, F.col("_cum_one") - 1).drop("_one", "_cum_one")


def position_cut(position: Column, n: int, fractions: Sequence[float]) -> Column:
    """Index of the slice ``[floor(r_i n), floor(r_(i+1) n))`` holding ``position``.

    ``fractions`` are the inner cut points r_1 < ... < r_(k-1) of [0, 1].
    """
    import math
    from fractions import Fraction

    out = F.lit(0)
    for r in fractions:
        start = int(math.floor(Fraction(str(r)) * n))
        out = out + F.when(position >= F.lit(start), 1).otherwise(0)
    return out.cast("int")


def equal_slices(position: Column, n: int, k: int) -> Column:
    """Slice c of k holding positions [floor(c n / k), floor((c + 1) n / k)), in integers."""
    reached = F.lit(k).cast("long") * (position.cast("long") + 1) - 1
    size = F.lit(max(n, 1)).cast("long")
    return ((reached - reached % size) / size).cast("int")


def exact_quantiles(long_df: DataFrame, value: str, probs: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """Linear-interpolation quantiles at position ``p (count - 1)`` per group.

    Works on the table of distinct values with their counts, so a group's values
    are never buffered in one task.  Returns ``by..., p, q`` for groups with at
    least one non-null value.
    """
    by = list(by)
    counts = (long_df.filter(F.col(value).isNotNull())
              .groupBy(*by, value).agg(F.count(F.lit(1)).alias("_c")))
    ranked = running_totals(counts, [F.col(value)], ["_c"], by=by, prefix="_cum")
    sizes = counts.groupBy(*by).agg(F.sum("_c").alias("_n"))
    prob_rows = F.array(*[F.lit(float(p)) for p in probs])
    targets = (sizes.select(*by, "_n", F.explode(prob_rows).alias("p"))
               .withColumn("_h", F.col("p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_h").cast("long"))
               .withColumn("_hi", F.ceil("_h").cast("long"))
               .withColumn("_frac", F.col("_h") - F.col("_lo")))
    # each target needs the values at two positions; emit both as rows
    ends = targets.select(*by, "p", "_frac",
                          F.explode(F.array(
                              F.struct(F.lit(0).alias("side"), F.col("_lo").alias("k")),
                              F.struct(F.lit(1).alias("side"), F.col("_hi").alias("k")),
                          )).alias("_e"))
    ends = ends.select(*[F.col(b).alias(f"_e_{b}") for b in by], "p", "_frac",
                       F.col("_e.side").alias("_side"), F.col("_e.k").alias("_k"))
    ends = materialize(ends)
    n_ends = ends.count()
    cond = [F.col(b).eqNullSafe(F.col(f"_e_{b}")) for b in by]
    cond.append((F.col("_cum_c") - F.col("_c") <= F.col("_k")) & (F.col("_k") < F.col("_cum_c")))
    joined = ranked.join(_broadcast_if_small(ends, n_ends), on=_all(cond), how="inner")
    hit = joined.select(*by, "p", "_frac", "_side", F.col(value).cast("double").alias("_v"))
    q = hit.groupBy(*by, "p").agg(
        F.max(F.when(F.col("_side") == 0, F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_side") == 1, F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    return q.select(*by, "p", (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).alias("q"))


def quantiles_wide(long_df: DataFrame, value: str, probs: dict[str, float],
                   by: Sequence[str] = ()) -> DataFrame:
    """``exact_quantiles`` pivoted to one column per named probability."""
    by = list(by)
    q = exact_quantiles(long_df, value, list(probs.values()), by=by)
    aggs = [F.max(F.when(F.abs(F.col("p") - F.lit(float(p))) < 1e-12, F.col("q"))).alias(name)
            for name, p in probs.items()]
    if not by:
        return q.agg(*aggs)
    return q.groupBy(*by).agg(*aggs)
