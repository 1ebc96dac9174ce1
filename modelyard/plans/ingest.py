"""Ingest jobs: typed bureau feed with a quarantine, narrow storage types,
current application rows merged from load batches, an item table kept from a
JSON change feed, and model score export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.session import scratch_path
from modelyard.sinks import publish_table, read_published
from modelyard.sources.feed import BUREAU_TYPES, infer_narrow_types, parse_feed
from modelyard.sources.files import read_lines
from modelyard.tables import read_table, utc_date


def ingest_feed(lines: DataFrame, out_root: str, types: dict[str, str] = BUREAU_TYPES) -> tuple[DataFrame, DataFrame]:
    """Parse every file of the feed; publish the typed table and the quarantine under ``out_root``."""
    typed, quarantine = parse_feed(lines, types)
    publish_table(typed, f"{out_root.rstrip('/')}/typed")
    publish_table(quarantine, f"{out_root.rstrip('/')}/quarantine")
    spark = lines.sparkSession
    return read_published(spark, f"{out_root}/typed"), read_published(spark, f"{out_root}/quarantine")


def bureau_feed_ingest(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    typed, _ = ingest_feed(read_table(spark, sf_dir, "feed_lines"), out_root or scratch_path(spark, "bureau_feed"))
    return typed


def latest_reports(applications: DataFrame, reports: DataFrame) -> DataFrame:
    """Each application with the latest report known on the day it was created (as-of join on ``app_id``).

    ``reports`` holds parsed feed rows.  Of reports with the same date, the one in the greater file name counts,
    then the later line.  ``n_reports`` counts the reports up to that day; without any, the rest is null.
    """
    fields = [c for c in BUREAU_TYPES if c not in ("app_id", "report_date")]
    apps = applications.select("app_id", utc_date(F.col("created_at")).alias("created_on"))
    known = apps.join(reports.withColumnRenamed("app_id", "_app_id"),
                      (F.col("app_id") == F.col("_app_id")) & (F.col("report_date") <= F.col("created_on")), "left")
    latest = F.max(F.when(F.col("_app_id").isNotNull(), F.struct("report_date", "file_name", "line_no", *fields)))
    chosen = known.groupBy("app_id", "created_on").agg(F.count("_app_id").alias("n_reports"), latest.alias("r"))
    return chosen.select("app_id", "n_reports", "r.report_date", F.datediff("created_on", "r.report_date").alias("days_old"),
                         *[f"r.{c}" for c in fields])


def enrich_applications(applications: DataFrame, folder: str, out_root: str) -> DataFrame:
    """Load every CSV file in ``folder`` and give each application its latest report.

    Publishes the typed lines, the invalid ones with file name and reason, and the enriched table under ``out_root``.
    """
    spark = applications.sparkSession
    reports, _ = ingest_feed(read_lines(spark, folder), out_root)
    publish_table(latest_reports(applications, reports), f"{out_root.rstrip('/')}/enriched")
    return read_published(spark, f"{out_root}/enriched")


def narrow_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    return infer_narrow_types(read_table(spark, sf_dir, "feed_lines"))


def application_current(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Merge all application loads into a current table, then re-apply them (no change)."""
    from modelyard.sources.merge import CurrentTable
    from modelyard.tables import current_order

    loads = read_table(spark, sf_dir, "applications")
    table = CurrentTable(spark, root or scratch_path(spark, "application_current"), "app_id",
                         current_order(loads.columns))
    table.merge(loads)
    return table.merge(loads)

