"""Screening jobs over the application table: which features predict the target,
and do they keep doing so over time?

Each job takes the folder holding the tables and returns a DataFrame.  Rows are
the current applications (one per ``app_id``, see ``tables.current_applications``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.keyed_random import partly_null_uniforms, poisson_counts, poisson_one
from modelyard.operators import screen
from modelyard.operators.grouped_auc import grouped_auc
from modelyard.operators.ordering import exact_quantiles, position_cut, with_positions
from modelyard.session import materialize
from modelyard.sinks import report_to_csv
from modelyard.tables import CURRENT_APPLICATIONS_SQL, load_current_applications, time_order

# Numeric application features (ids, the label and the regression label excluded).
NUMERIC_FEATURES = ["amount", "amount_usd", "term_months", "income", "balance", "age",
                    "n_prev_apps", "bureau_score", "bureau_inq_6m", "util_ratio", "form_version"]
# String application features.
STRING_FEATURES = ["channel", "status", "birth_date", "region", "email_domain", "device_os",
                   "agent_note", "promo_code"]
# Categorical features of the WOE / IV reports (term_months compared as text).
CATEGORICAL_FEATURES = ["channel", "status", "region", "email_domain", "device_os", "term_months"]



def labelled_in_time_order(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, int]:
    """Current labelled applications with their 0-based ``position`` by (created_at, app_id)."""
    apps = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    ranked = with_positions(apps, time_order())
    n = ranked.count()
    return ranked, n


def feature_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = load_current_applications(spark, sf_dir)
    return screen.feature_auc(apps, NUMERIC_FEATURES)


def woe_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = load_current_applications(spark, sf_dir)
    return screen.woe_table(apps, CATEGORICAL_FEATURES)


def information_value(spark: SparkSession, sf_dir: str) -> DataFrame:
    apps = load_current_applications(spark, sf_dir)
    return screen.information_value(apps, CATEGORICAL_FEATURES)


def stability_table(spark: SparkSession, sf_dir: str,
                    split_ranges: tuple[float, ...] = (0, .25, .5, .75, 1)) -> DataFrame:
    ranked, n = labelled_in_time_order(spark, sf_dir)
    periods = ranked.withColumn("period", position_cut(F.col("position"), n, split_ranges[1:-1]))
    return screen.feature_stability(periods, NUMERIC_FEATURES, STRING_FEATURES)


def feature_stability(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stability report, also written as a CSV with a header."""
    return report_to_csv(stability_table(spark, sf_dir), out_dir, "feature_stability")


def stability_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return screen.stability_flags(stability_table(spark, sf_dir))


def _known_values(features: list[str]) -> Column:
    """Array of the features as doubles, NaN as null."""
    return F.array(*[F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double")) for f in features]).alias("values")


def _name_of(names: list[str], place: str) -> Column:
    return F.array(*[F.lit(name) for name in names])[F.col(place)]


def bootstrap_auc(spark: SparkSession, sf_dir: str, n: int = 30, seed: int = 42, default_auc: float = 0.5,
                  trusted_std: float = 0.07) -> DataFrame:
    """AUC of each feature on ``n`` Poisson-weighted bootstrap replicates, and its spread.

    A replicate where a feature has one class only (or no rows) counts as ``default_auc``.
    """
    apps = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    rows = materialize(apps.select("app_id", "target", *NUMERIC_FEATURES))

    def spread(part: DataFrame) -> DataFrame:
        return part.select(F.lit(0).alias("first"), _known_values(NUMERIC_FEATURES), F.col("target").alias("label"),
                           poisson_counts(n, seed, F.col("app_id")).alias("weights"))

    aucs = grouped_auc(rows, spread, replicates=n).withColumn("feature", _name_of(NUMERIC_FEATURES, "group"))
    grid = (spark.createDataFrame([(f,) for f in NUMERIC_FEATURES], "feature string")
            .select("feature", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("replicate")))
    full = grid.join(aucs, ["feature", "replicate"], "left").withColumn(
        "auc", F.coalesce(F.col("auc"), F.lit(default_auc)))
    out = full.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_replicates"), F.avg("auc").alias("mean_auc"),
        F.stddev_samp("auc").alias("std_auc"), F.min("auc").alias("min_auc"), F.max("auc").alias("max_auc"))
    return out.withColumn("trusted", F.col("std_auc") < trusted_std).withColumn(
        "distance", F.abs(F.col("mean_auc") - 0.5)).orderBy(F.col("distance").desc())


def random_feature_baseline(spark: SparkSession, sf_dir: str, n_features: int = 499, seed: int = 7,
                            bins: int = 10) -> DataFrame:
    """AUC and IV of random, partly null features: the noise floor a real feature must beat.

    Feature f is a keyed uniform draw per application, null with probability
    f / (2 n_features); IV uses ten equal-width bins of the draw as levels; nulls
    count in the last one.
    """
    apps = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())

    def spread(part: DataFrame) -> DataFrame:
        return part.select(F.lit(0).alias("first"), F.col("target").alias("label"),
                           partly_null_uniforms(n_features, seed, F.col("app_id")).alias("values"))

    rows = materialize(apps.select("app_id", "target"))
    bad = rows.filter("target = 1").count()
    good = rows.count() - bad
    found = grouped_auc(rows, spread, below=[i / bins for i in range(1, bins)])
    aucs = found.select(F.col("group").alias("feature"), F.col("auc").alias("v"), F.lit("auc").alias("measure"))

    def in_bin(below: str, size: int) -> Column:
        upto = F.concat(F.array(F.lit(0).cast("long")), F.col(below), F.array(F.lit(size).cast("long")))
        return upto[F.col("value") + 1] - upto[F.col("value")]

    binned = (found.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("value"))
              .select(F.col("group").alias("feature"), "value", in_bin("pos_below", bad).alias("pos"),
                      in_bin("neg_below", good).alias("neg")).filter("pos + neg > 0"))
    ivs = screen.iv_from_woe(screen.woe_from_counts(binned, ["feature"]), ["feature"]).select(
        "feature", F.col("iv").alias("v"), F.lit("iv").alias("measure"))
    both = materialize(aucs.unionByName(ivs))
    summary = both.groupBy("measure").agg(
        F.count("v").alias("n_features"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(both, "v", [0.05, 0.95], by=["measure"]).groupBy("measure").agg(
        F.max(F.when(F.col("p") == 0.05, F.col("q"))).alias("q05"),
        F.max(F.when(F.col("p") == 0.95, F.col("q"))).alias("q95"))
    return summary.join(q, "measure", "left").orderBy("measure")


def interaction_search(spark: SparkSession, sf_dir: str, gain_percent: float = 1.4, na_threshold: float = 0.98,
                       seed: int = 42, null_free_parents: bool = False) -> DataFrame:
    """AUC of every pairwise combination of numeric features on a bootstrap, kept when it beats both parents.

    The bootstrap draws with replacement: each application has a keyed Poisson weight.

    A candidate is skipped when its non-null share is below ``na_threshold`` or all
    its values sum to 0; it is kept when |auc - 0.5| exceeds both parents' by
    ``gain_percent / 100``.  With ``null_free_parents`` only parents without
    nulls in the sample are combined.
    """
    from modelyard.plans.preparation import COMBINATIONS, combined_pairs, pair_names

    apps = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    sample = materialize(apps.select("target", poisson_one(seed, F.lit(0), F.col("app_id")).alias("w"), *NUMERIC_FEATURES)
                         .filter("w > 0"))
    feats = list(NUMERIC_FEATURES)
    if null_free_parents:
        nulls = sample.agg(*[F.count_if(F.col(f).isNull()).alias(f) for f in feats]).collect()[0]
        feats = [f for f in feats if nulls[f] == 0]
    counted = [F.col("target").alias("label"), F.array("w").alias("weights")]
    parents = grouped_auc(sample, lambda part: part.select(F.lit(0).alias("first"), _known_values(feats), *counted)).select(
        _name_of(feats, "group").alias("feature"), F.col("auc").alias("p_auc"))
    names = [(x, y, combo) for x, y in pair_names(feats) for combo in COMBINATIONS]

    def spread(part: DataFrame) -> DataFrame:
        pairs = combined_pairs(part.select(*counted, *feats), feats, ["label", "weights"])
        return pairs.select((F.col("pair") * len(COMBINATIONS)).alias("first"), "values", "label", "weights")

    aucs = grouped_auc(sample, spread)
    rows = sample.agg(F.sum("w")).first()[0] or 0
    candidates = spark.createDataFrame([(i, *name) for i, name in enumerate(names)],
                                       "group int, x_name string, y_name string, combo string")
    px = parents.select(F.col("feature").alias("x_name"), F.col("p_auc").alias("auc_x"))
    py = parents.select(F.col("feature").alias("y_name"), F.col("p_auc").alias("auc_y"))
    out = candidates.join(aucs, "group", "left").join(px, "x_name").join(py, "y_name")
    share = F.coalesce(F.col("n_pos") + F.col("n_neg"), F.lit(0)) / F.lit(float(rows))
    skipped = (share < na_threshold) | (F.coalesce(F.col("total"), F.lit(0.0)) == 0)
    best_parent = F.greatest(F.abs(F.col("auc_x") - 0.5), F.abs(F.col("auc_y") - 0.5))
    kept = ~skipped & (F.abs(F.col("auc") - 0.5) > best_parent + gain_percent / 100.0)
    return out.select("x_name", "y_name", "combo", share.alias("non_null_share"), "auc", "auc_x", "auc_y",
                      skipped.alias("skipped"), F.coalesce(kept, F.lit(False)).alias("kept")
                      ).orderBy(F.col("kept").desc(), F.abs(F.col("auc") - 0.5).desc())


def dataset_report(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """The standard bundle on the application table, each part published under ``out_root``.

    Parts: correlations, monthly volume, bad rate by period, amount histograms,
    first-half versus second-half distribution, feature stability, and the
    numeric and categorical column reports.  Returns an index of the parts.
    """
    from modelyard.plans import association, drift, profiling
    from modelyard.session import scratch_path
    from modelyard.sinks import publish_table

    out_root = (out_root or scratch_path(spark, "dataset_report")).rstrip("/")
    parts = {
        "correlations": lambda: association.correlation_matrix(spark, sf_dir),
        "monthly_volume": lambda: profiling.monthly_volume(spark, sf_dir),
        "target_rate_by_period": lambda: profiling.target_rate_by_period(spark, sf_dir, sens=32),
        "histogram": lambda: association.histogram(spark, sf_dir),
        "split_distribution": lambda: drift.split_distribution(spark, sf_dir),
        "feature_stability": lambda: stability_table(spark, sf_dir),
        "numeric_report": lambda: profiling.numeric_report(spark, sf_dir),
        "categorical_report": lambda: profiling.categorical_report(spark, sf_dir),
    }
    index = []
    for name, build in parts.items():
        path = publish_table(build(), f"{out_root}/{name}")
        index.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(index, "section string, path string, n_rows bigint")


def _feature_auc_sql(features: list[str]) -> str:
    long = "\n    UNION ALL ".join(
        f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value, target FROM lab WHERE {f} IS NOT NULL"
        for f in features)
    return f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
     lab AS (SELECT * FROM cur WHERE target IS NOT NULL),
     long AS ({long}),
     counts AS (SELECT feature, value, count(*) FILTER (WHERE target = 1) AS pos,
                       count(*) FILTER (WHERE target = 0) AS neg FROM long GROUP BY feature, value),
     cum AS (SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY value
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - neg AS neg_below
             FROM counts),
     agg AS (SELECT feature, sum(pos) AS n_pos, sum(neg) AS n_neg, sum(pos * (neg_below + 0.5 * neg)) AS wins
             FROM cum GROUP BY feature),
     names AS (SELECT unnest([{", ".join(f"'{f}'" for f in features)}]) AS feature)
SELECT names.feature, CAST(coalesce(n_pos, 0) AS BIGINT) AS n_pos, CAST(coalesce(n_neg, 0) AS BIGINT) AS n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS auc
FROM names LEFT JOIN agg USING (feature)
"""


# Reference SQL (DuckDB dialect): AUC of each numeric feature by its class-count table.
FEATURE_AUC_SQL = _feature_auc_sql(NUMERIC_FEATURES)
