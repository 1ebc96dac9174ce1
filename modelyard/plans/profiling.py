"""Profiling jobs over the application table: nulls, sentinels, levels, moments,
time volumes and target balance.

Jobs that describe the table as loaded use every row (repeats kept); jobs about
applications use the current rows (one per ``app_id``).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from modelyard.operators import profile
from modelyard.session import scratch_path
from modelyard.sinks import write_parquet
from modelyard.tables import CURRENT_APPLICATIONS_SQL, load_current_applications, read_table, utc_date, utc_month

# Numeric features of the describe report.
DESCRIBE_FEATURES = ["amount", "amount_usd", "term_months", "income", "balance", "age",
                     "n_prev_apps", "bureau_score", "bureau_inq_6m", "util_ratio", "form_version"]
# Numeric features of the short numeric report.
REPORT_FEATURES = DESCRIBE_FEATURES + ["recovered_amount"]
# Categorical columns explored level by level (term_months as text).
EXPLORE_COLUMNS = ["channel", "status", "region", "email_domain", "device_os", "term_months"]
ID_COLUMNS = ("app_id", "customer_id", "partner_id")


def _apps(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "applications")


def _numeric_non_id(df: DataFrame) -> list[str]:
    from pyspark.sql.types import NumericType

    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in ID_COLUMNS]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def null_profile(spark: SparkSession, sf_dir: str, percent: float = 0.1) -> DataFrame:
    return profile.null_profile(_apps(spark, sf_dir), percent)


def null_ladder(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.null_ladder(profile.null_profile(_apps(spark, sf_dir)))


def row_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.row_completeness(_apps(spark, sf_dir), keep=["app_id", "loaded_at"])


def sentinel_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = _apps(spark, sf_dir)
    return profile.sentinel_scan(apps, _numeric_non_id(apps))


def variance_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = _apps(spark, sf_dir)
    return profile.variance_screen(apps, _numeric_non_id(apps))


def categorical_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = _apps(spark, sf_dir)
    return profile.categorical_report(apps, _string_columns(apps))


def numeric_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.numeric_report(_apps(spark, sf_dir), REPORT_FEATURES)


def describe(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.describe(_apps(spark, sf_dir), DESCRIBE_FEATURES)


def explore_variable(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.explore_variables(_apps(spark, sf_dir), EXPLORE_COLUMNS)


def useful_categoricals(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = _apps(spark, sf_dir)
    return profile.useful_categoricals(apps, _string_columns(apps))


def equal_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.equal_columns(_apps(spark, sf_dir))


def downcast(spark: SparkSession, sf_dir: str) -> DataFrame:
    return profile.downcast(_apps(spark, sf_dir), keep=ID_COLUMNS)


def select_columns_like(df: DataFrame, pattern: str, keep: tuple[str, ...] = ("app_id",)) -> DataFrame:
    """Keep ``keep`` and then, in table order, non-string columns whose name matches ``pattern``."""
    rx = re.compile(pattern)
    chosen = [f.name for f in df.schema.fields
              if f.name not in keep and rx.search(f.name) and not isinstance(f.dataType, StringType)]
    return df.select(*keep, *chosen)


def select_columns(spark: SparkSession, sf_dir: str, pattern: str = "a") -> DataFrame:
    return select_columns_like(_apps(spark, sf_dir), pattern)


def safe_name(name: str) -> str:
    """Replace '.', '[' and ']' by '_' and collapse runs of '_'."""
    return re.sub(r"_+", "_", re.sub(r"[.\[\]]", "_", name))


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its safe name; two columns mapping to one name is an error."""
    new = [safe_name(c) for c in df.columns]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"column names collide after normalising: {dup}")
    return df.toDF(*new)


def normalize_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    return normalize_column_names(_apps(spark, sf_dir))


def drop_sparse_columns(df: DataFrame, target: str = "target", key: str = "app_id",
                        min_in_column: int = 30) -> tuple[DataFrame, DataFrame]:
    """Drop unlabelled rows, then columns with fewer than ``min_in_column`` non-null values.

    Returns the reduced table and a description: one row per column with
    ``n_non_null`` and ``kept``, plus ``__rows__`` holding the remaining row count.
    """
    rows = df.filter(F.col(target).isNotNull())
    cols = df.columns
    wide = rows.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("long").alias("n_non_null"),
                      F.lit(i).alias("_ord")) for i, c in enumerate(cols)]
    items.append(F.struct(F.lit("__rows__").alias("column_name"), F.col("_rows").cast("long").alias("n_non_null"),
                          F.lit(len(cols)).alias("_ord")))
    desc = wide.select(F.explode(F.array(*items)).alias("_s")).select("_s.*")
    always = F.col("column_name").isin(key, target, "__rows__")
    desc = desc.withColumn("kept", always | (F.col("n_non_null") >= min_in_column)).orderBy("_ord").drop("_ord")
    kept = [r["column_name"] for r in desc.filter("kept").collect() if r["column_name"] != "__rows__"]
    return rows.select(*[F.col(f"`{c}`") for c in kept]), desc


def drop_sparse(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                min_in_column: int = 30) -> DataFrame:
    """Describe and write the reduced table (labelled rows, populated columns)."""
    reduced, desc = drop_sparse_columns(_apps(spark, sf_dir), min_in_column=min_in_column)
    write_parquet(reduced, out_dir or scratch_path(spark, "drop_sparse"))
    return desc


DATE_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy")


def parse_date_text(c) -> "F.Column":
    """Read 'yyyy-MM-dd', 'yyyy-MM-dd HH:mm:ss' or 'dd/MM/yyyy' as a UTC time; else null."""
    return F.coalesce(*[F.try_to_timestamp(F.concat(c, F.lit(" Z")), F.lit(f"{fmt} X")) for fmt in DATE_FORMATS])


def days_before(reference, when) -> "F.Column":
    """Whole days from ``when`` to ``reference``, floored, counting time of day."""
    micros = F.unix_micros(reference) - F.unix_micros(when)
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("long")


def dates_to_age_frame(df: DataFrame, date_columns: list[str], reference: str = "created_at",
                       keep: tuple[str, ...] = ("app_id",)) -> DataFrame:
    outs = []
    types = dict(df.dtypes)
    for c in date_columns:
        when = parse_date_text(F.col(c)) if types[c] == "string" else F.col(c).cast("timestamp")
        outs.append(days_before(F.col(reference), when).alias(f"converted_{c}"))
    return df.select(*keep, reference, *outs)


def dates_to_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dates_to_age_frame(_apps(spark, sf_dir), ["birth_date", "employed_since"])


def month_of(c: str) -> "F.Column":
    return utc_month(F.col(c))


def monthly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = load_current_applications(spark, sf_dir)
    return (cur.groupBy(month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_apps"), F.min("amount").alias("min_amount"),
                 F.max("amount").alias("max_amount"),
                 F.count_distinct("customer_id").alias("n_customers"))
            .orderBy("month"))


def target_rate_by_period(spark: SparkSession, sf_dir: str, sens: int = 10) -> DataFrame:
    cur = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    slice_ = F.lit(0) if sens >= 32 else F.floor(F.dayofmonth(utc_date(F.col("created_at"))) / F.lit(sens))
    return (cur.groupBy(month_of("created_at").alias("month"), slice_.cast("int").alias("slice"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("target").cast("long").alias("n_bad"))
            .withColumn("bad_rate", F.col("n_bad") / F.col("n"))
            .orderBy("month", "slice"))


# Channel levels of the monthly pivot.
CHANNEL_LEVELS = ["app", "branch", "partner", "web"]


def category_pivot(spark: SparkSession, sf_dir: str, column: str = "channel",
                   levels: list[str] | None = None) -> DataFrame:
    """Month by level counts, zero-filled; the level list is fixed, so no data-driven pivot."""
    levels = levels or CHANNEL_LEVELS
    cur = load_current_applications(spark, sf_dir)
    aggs = [F.count_if(F.col(column) == F.lit(lv)).cast("long").alias(lv) for lv in levels]
    aggs.append(F.count_if(F.col(column).isNull()).cast("long").alias(f"{column}_null"))
    return cur.groupBy(month_of("created_at").alias("month")).agg(*aggs).orderBy("month")


def value_frequencies(spark: SparkSession, sf_dir: str, column: str = "status") -> DataFrame:
    cur = load_current_applications(spark, sf_dir)
    counts = cur.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    # the level table is small; its total is taken over one window
    total = F.sum("n").over(Window.partitionBy())
    return (counts.withColumn("percent", F.lit(100.0) * F.col("n") / total)
            .orderBy(F.col("n").desc(), F.col(column).asc_nulls_last()))


def group_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    cur = load_current_applications(spark, sf_dir)
    return cur.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("n_apps"), F.min("amount").alias("min_amount"),
        F.avg("amount").alias("mean_amount"), F.max("amount").alias("max_amount"),
        F.count_distinct(F.when(F.col("target") == 1, F.col("customer_id"))).alias("n_customers_bad"),
        F.count_distinct(F.when(F.col("target") == 0, F.col("customer_id"))).alias("n_customers_good"),
    )


def target_balance(spark: SparkSession, sf_dir: str, configured_weight: float = 7.0) -> DataFrame:
    cur = load_current_applications(spark, sf_dir)
    agg = cur.agg(
        F.count("target").alias("n_rows"), F.count_if(F.col("target") == 1).alias("n_bad"),
        F.count_if(F.col("target") == 0).alias("n_good"),
        F.count_if(F.col("target").isNull()).alias("n_unlabelled"))
    cw = F.when(F.col("n_bad") > 0, F.col("n_rows") / F.col("n_bad"))
    return agg.select(
        F.col("n_rows").cast("long").alias("n_rows"), F.col("n_bad").cast("long").alias("n_bad"),
        F.col("n_good").cast("long").alias("n_good"), F.col("n_unlabelled").cast("long").alias("n_unlabelled"),
        F.when(F.col("n_rows") > 0, F.col("n_bad") / F.col("n_rows")).alias("bad_rate"),
        cw.alias("class_weight"),
        (F.abs(cw - F.lit(configured_weight)) > 0.05).alias("weight_off"))


# Reference SQL (DuckDB dialect) stating what the queries above return; tests compare the two.
MONTHLY_VOLUME_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL})
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n_apps,
       min(amount) AS min_amount, max(amount) AS max_amount, count(DISTINCT customer_id) AS n_customers
FROM cur GROUP BY 1 ORDER BY 1
"""

TARGET_RATE_BY_PERIOD_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL})
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(floor(day(created_at) / 10) AS INT) AS slice,
       count(*) AS n, CAST(sum(target) AS BIGINT) AS n_bad, sum(target) / count(*) AS bad_rate
FROM cur WHERE target IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

VALUE_FREQUENCIES_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
     c AS (SELECT status, count(*) AS n FROM cur GROUP BY status)
SELECT status, n, 100.0 * n / sum(n) OVER () AS percent FROM c ORDER BY n DESC, status ASC NULLS LAST
"""

GROUP_SUMMARY_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL})
SELECT partner_id, count(*) AS n_apps, min(amount) AS min_amount, avg(amount) AS mean_amount,
       max(amount) AS max_amount,
       count(DISTINCT CASE WHEN target = 1 THEN customer_id END) AS n_customers_bad,
       count(DISTINCT CASE WHEN target = 0 THEN customer_id END) AS n_customers_good
FROM cur GROUP BY partner_id
"""

TARGET_BALANCE_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
     a AS (SELECT count(target) AS n_rows, count(*) FILTER (WHERE target = 1) AS n_bad,
                  count(*) FILTER (WHERE target = 0) AS n_good,
                  count(*) FILTER (WHERE target IS NULL) AS n_unlabelled FROM cur)
SELECT n_rows, n_bad, n_good, n_unlabelled,
       CASE WHEN n_rows > 0 THEN n_bad / n_rows END AS bad_rate,
       CASE WHEN n_bad > 0 THEN n_rows / n_bad END AS class_weight,
       abs(CASE WHEN n_bad > 0 THEN n_rows / n_bad END - 7.0) > 0.05 AS weight_off
FROM a
"""

CATEGORY_PIVOT_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL})
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) FILTER (WHERE channel = 'app') AS app, count(*) FILTER (WHERE channel = 'branch') AS branch,
       count(*) FILTER (WHERE channel = 'partner') AS partner, count(*) FILTER (WHERE channel = 'web') AS web,
       count(*) FILTER (WHERE channel IS NULL) AS channel_null
FROM cur GROUP BY 1 ORDER BY 1
"""
