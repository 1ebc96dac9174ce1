"""Long form: many feature columns as ``(ids..., feature, value)`` rows.

Per-feature statistics then become one grouped aggregation instead of one job per
column.  Numeric features are cast to double with NaN turned into null; string
features keep their text.  Repeated rows stay repeated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numeric_long(df: DataFrame, features: Sequence[str], ids: Sequence[str] = (),
                 feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot numeric ``features`` to ``ids..., feature, value double``; NaN becomes null."""
    cast = df.select(*ids, *[
        F.when(F.isnan(F.col(c).cast("double")), None).otherwise(F.col(c).cast("double")).alias(c)
        for c in features])
    return cast.unpivot(list(ids), list(features), feature_col, value_col)


def string_long(df: DataFrame, features: Sequence[str], ids: Sequence[str] = (),
                feature_col: str = "feature", value_col: str = "value") -> DataFrame:
    """Unpivot ``features`` (cast to text) to ``ids..., feature, value string``."""
    cast = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in features])
    return cast.unpivot(list(ids), list(features), feature_col, value_col)
