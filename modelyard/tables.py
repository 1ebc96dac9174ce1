"""Reading the raw tables and the shared clean-up steps applied before analysis.

* ``current_applications``: one row per ``app_id`` out of a load history that holds
  late rows, corrections and exact re-sends.  The winner has the latest
  ``loaded_at``; remaining ties go to the larger ``amount``, then the smaller
  ``status``.
* ``distinct_predictions``: rows equal in ``pred_id`` are copies; keep one and
  drop null / NaN scores.
* ``labelled_scores``: prediction rows joined to the target of the current
  application row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


APPLICATION_IDS = ("app_id", "customer_id", "partner_id")

# Columns ordering an application's loads; the rest only break ties among them.
CURRENT_ORDER_COLUMNS = ("app_id", "loaded_at", "amount", "status")


def current_order(columns: list[str] | tuple[str, ...] = ()) -> list[Column]:
    """Winner of an application's loads: latest load, then larger amount, then smaller status.

    Loads that tie on these yet differ elsewhere are ordered by the other ``columns``
    in their given order, ascending with nulls last, so the pick is deterministic.
    """
    rest = [F.col(c).asc_nulls_last() for c in columns if c not in CURRENT_ORDER_COLUMNS]
    return [F.col("loaded_at").desc_nulls_last(), F.col("amount").desc_nulls_last(),
            F.col("status").asc_nulls_last(), *rest]


def utc_date(at: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(86_400_000_000)).cast("int"))


def utc_month(at: Column) -> Column:
    """First day of a timestamp's month in UTC."""
    return F.trunc(utc_date(at), "month")


def utc_quarter(at: Column) -> Column:
    """First day of a timestamp's quarter in UTC."""
    return F.trunc(utc_date(at), "quarter")


def time_order() -> list[Column]:
    """Applications in time order: creation time, then key."""
    return [F.col("created_at").asc(), F.col("app_id").asc()]


def load_order() -> list[Column]:
    """Application loads in time order: creation time, key, then load time."""
    return [F.col("created_at").asc(), F.col("app_id").asc(), F.col("loaded_at").asc()]


def current_applications(apps: DataFrame) -> DataFrame:
    """One current row per application (shuffle on ``app_id`` only; groups are tiny)."""
    w = Window.partitionBy("app_id").orderBy(*current_order(apps.columns))
    return apps.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


# Columns of the applications table in stored order (the tie-break order of the SQL below).
APPLICATION_COLUMNS = ("app_id customer_id partner_id created_at loaded_at channel status amount amount_usd "
                       "term_months income balance age birth_date employed_since region email_domain device_os "
                       "n_prev_apps bureau_score bureau_inq_6m util_ratio form_version agent_note target "
                       "recovered_amount promo_code").split()

# The same one-row-per-application rule in SQL, as a CTE body over a view named applications.
CURRENT_APPLICATIONS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY app_id
           ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST, status ASC NULLS LAST,
                    {", ".join(f"{c} ASC NULLS LAST" for c in APPLICATION_COLUMNS if c not in CURRENT_ORDER_COLUMNS)}
           ) AS _rn
  FROM applications) WHERE _rn = 1
"""


def load_current_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_applications(read_table(spark, base_dir, "applications"))


def not_nan(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def distinct_predictions(preds: DataFrame, model: str | None = None) -> DataFrame:
    """One row per ``pred_id`` (copies share it), with a usable score."""
    if model is not None:
        preds = preds.filter(F.col("model") == model)
    return preds.filter(not_nan(F.col("score"))).dropDuplicates(["pred_id"])


def labelled_scores(preds: DataFrame, current_apps: DataFrame, model: str | None = None,
                    label: str = "target") -> DataFrame:
    """Scored rows with the current application's non-null target as ``label``."""
    labels = current_apps.filter(F.col(label).isNotNull()).select("app_id", F.col(label).alias("label"))
    return distinct_predictions(preds, model).join(labels, "app_id")


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    from pyspark.sql.types import StringType

    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, StringType) and f.name not in exclude]
