"""Evaluating model scores of applications: ROC, calibration, gains, thresholds,
blends, score correlations and paired comparisons.

Scored rows are one per ``pred_id`` (copies share it) with a usable score; labels
are the targets of the current application rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from modelyard.functions.distributions import t_p_value
from modelyard.operators.curves import auc_ks, class_counts, roc_points
from modelyard.operators.ordering import position_cut, with_positions
from modelyard.operators.stats import pearson_pairs, two_sample
from modelyard.session import scratch_path
from modelyard.sinks import write_csv
from modelyard.tables import (CURRENT_APPLICATIONS_SQL, distinct_predictions, labelled_scores, load_current_applications,
                              not_nan, read_table, utc_month)

# Models scored in the prediction table, in report order.
MODELS = ["gbt_bag_v1", "gbt_bag_v2", "logit_base", "tree_d5", "mlp_small"]
# Blend weights per model.
BLEND_WEIGHTS = {"gbt_bag_v1": 2.0, "gbt_bag_v2": 2.0, "logit_base": 1.0, "tree_d5": 0.5, "mlp_small": 1.0}


def _scored(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    preds = read_table(spark, sf_dir, "predictions")
    cur = load_current_applications(spark, sf_dir)
    return labelled_scores(preds, cur, model)


def roc_curve(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1") -> DataFrame:
    rows = _scored(spark, sf_dir, model)
    counts = class_counts(rows, "score", "label")
    pts = roc_points(counts)
    auc = auc_ks(counts).select("auc")
    start = spark.createDataFrame([(math.inf, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    curve = start.unionByName(pts)
    out = curve.withColumn("_g", F.lit(0)).join(F.broadcast(auc.withColumn("_g", F.lit(0))), "_g").drop("_g")
    return out.orderBy(F.col("threshold").desc())


def compare_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC where a high score means good: the label is inverted (good = 1)."""
    rows = _scored(spark, sf_dir)
    counts = class_counts(rows, "score", "label", by=["model"], positive=0)
    res = auc_ks(counts, by=["model"])
    return res.select("model", (F.col("n_pos") + F.col("n_neg")).alias("n"),
                      F.col("n_pos").alias("n_good"), F.col("n_neg").alias("n_bad"), "auc").orderBy("model")


def log_loss(spark: SparkSession, sf_dir: str, eps: float = 1e-15) -> DataFrame:
    rows = _scored(spark, sf_dir)
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    return rows.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.avg(ll).alias("log_loss")).orderBy("model")


def threshold_metrics(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1",
                      cutoffs: tuple[float, ...] = (0.1, 0.2, 0.3, 0.5)) -> DataFrame:
    rows = _scored(spark, sf_dir, model)
    per = rows.select("label", F.explode(F.array(*[F.lit(float(c)) for c in cutoffs])).alias("cutoff"),
                      "score").withColumn("pred", (F.col("score") > F.col("cutoff")).cast("int"))
    c = per.groupBy("cutoff").agg(
        F.count_if((F.col("pred") == 1) & (F.col("label") == 1)).alias("tp"),
        F.count_if((F.col("pred") == 1) & (F.col("label") == 0)).alias("fp"),
        F.count_if((F.col("pred") == 0) & (F.col("label") == 0)).alias("tn"),
        F.count_if((F.col("pred") == 0) & (F.col("label") == 1)).alias("fn"))
    tp, fp, tn, fn = (F.col(x).cast("double") for x in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    f1_1 = F.when(F.col("tp") > 0, 2 * tp / (2 * tp + fp + fn)).otherwise(0.0)
    f1_0 = F.when(F.col("tn") > 0, 2 * tn / (2 * tn + fp + fn)).otherwise(0.0)
    po = (tp + tn) / n
    pe = ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    base = (tp + fn) / n
    return c.select(
        "cutoff", *[F.col(x).cast("long").alias(x) for x in ("tp", "fp", "tn", "fn")],
        po.alias("accuracy"), f1_1.alias("f1"),
        (((tp + fn) * f1_1 + (tn + fp) * f1_0) / n).alias("f1_weighted"),
        F.when(pe < 1, (po - pe) / (1 - pe)).alias("kappa"),
        ((fp + fn) / n).alias("brier"),
        (precision * recall + base * (1 - recall)).alias("average_precision"),
    ).orderBy("cutoff")


def gains_lift(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1", groups: int = 10) -> DataFrame:
    rows = _scored(spark, sf_dir, model)
    ranked = with_positions(rows, [F.col("score").desc(), F.col("pred_id").asc()])
    n = ranked.count()
    cuts = [g / groups for g in range(1, groups)]
    per = (ranked.withColumn("group", position_cut(F.col("position"), n, cuts) + 1)
           .groupBy("group").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("label").cast("long").alias("n_bad")))
    # at most `groups` rows: a single ordered window is fine
    w = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy()
    out = (per.withColumn("cum_bad", F.sum("n_bad").over(w))
           .withColumn("_cum_rows", F.sum("n_rows").over(w))
           .withColumn("_P", F.sum("n_bad").over(total)))
    avg_case = F.col("_P") * F.col("_cum_rows") / F.lit(float(n))
    return out.select(
        F.col("group").cast("int").alias("group"), F.col("n_rows").cast("long").alias("n_rows"), "n_bad",
        F.col("cum_bad").cast("long").alias("cum_bad"),
        F.least(F.col("_P"), F.col("_cum_rows")).cast("long").alias("best_case"),
        avg_case.alias("average_case"),
        F.when(avg_case > 0, F.col("cum_bad") / avg_case).alias("lift")).orderBy("group")


def calibration_curve(spark: SparkSession, sf_dir: str, bins: int = 10) -> DataFrame:
    rows = _scored(spark, sf_dir)
    b = F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)).cast("int")
    brier = rows.groupBy("model").agg(F.avg((F.col("score") - F.col("label")) ** 2).alias("brier"))
    per = rows.groupBy("model", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("frac_bad"))
    return per.join(F.broadcast(brier), "model").select(
        "model", "bin", "n", "mean_score", "frac_bad", "brier").orderBy("model", "bin")


def auc_by_month(spark: SparkSession, sf_dir: str, min_rows: int = 30) -> DataFrame:
    preds = distinct_predictions(read_table(spark, sf_dir, "predictions"))
    cur = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    rows = preds.join(cur.select("app_id", F.col("target").alias("label"),
                                 utc_month(F.col("created_at")).alias("month")), "app_id")
    counts = class_counts(rows, "score", "label", by=["model", "month"])
    res = auc_ks(counts, by=["model", "month"])
    n = F.col("n_pos") + F.col("n_neg")
    return res.filter(n >= min_rows).select("model", "month", n.alias("n"), "auc").orderBy("model", "month")


def blend_scores(preds: DataFrame, weights: dict[str, float], models: list[str]) -> DataFrame:
    """Per app: number of scores, plain mean, weighted blend and each model's mean."""
    wmap = F.create_map(*[x for m, w in weights.items() for x in (F.lit(m), F.lit(float(w)))])
    rows = preds.withColumn("_w", wmap[F.col("model")])
    return rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("n_scores"), F.avg("score").alias("mean_score"),
        (F.sum(F.col("_w") * F.col("score")) / F.sum(F.when(F.col("score").isNotNull(), F.col("_w")))).alias("blend"),
        *[F.avg(F.when(F.col("model") == m, F.col("score"))).alias(m) for m in models])


def blend_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds = distinct_predictions(read_table(spark, sf_dir, "predictions"))
    return blend_scores(preds, BLEND_WEIGHTS, MODELS)


def prediction_correlation(spark: SparkSession, sf_dir: str) -> DataFrame:
    preds = distinct_predictions(read_table(spark, sf_dir, "predictions"))
    per_app = preds.groupBy("app_id").agg(*[F.avg(F.when(F.col("model") == m, F.col("score"))).alias(m)
                                            for m in MODELS])
    cur = load_current_applications(spark, sf_dir).select("app_id", "target")
    wide = per_app.join(cur, "app_id", "left")
    pairs = pearson_pairs(wide, MODELS + ["target"], ordered=True)
    return pairs.select(F.col("feature_a").alias("column_a"), F.col("feature_b").alias("column_b"), "n", "r")


def fold_aucs(rows: DataFrame) -> DataFrame:
    """AUC per model and fold (folds of single fits are null and skipped)."""
    folded = rows.filter(F.col("fold").isNotNull())
    return auc_ks(class_counts(folded, "score", "label", by=["model", "fold"]), by=["model", "fold"])


def paired_t_test(spark: SparkSession, sf_dir: str, model_a: str = "gbt_bag_v1",
                  model_b: str = "gbt_bag_v2") -> DataFrame:
    rows = _scored(spark, sf_dir).filter(F.col("model").isin(model_a, model_b))
    aucs = fold_aucs(rows)
    wide = aucs.groupBy("fold").agg(F.max(F.when(F.col("model") == model_a, F.col("auc"))).alias("a"),
                                    F.max(F.when(F.col("model") == model_b, F.col("auc"))).alias("b"))
    d = wide.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).select((F.col("a") - F.col("b")).alias("d"))
    agg = d.agg(F.count(F.lit(1)).alias("n_pairs"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("_s"))
    t = F.when((F.col("n_pairs") >= 2) & (F.col("_s") > 0), F.col("mean_diff") / (F.col("_s") / F.sqrt("n_pairs")))
    out = agg.withColumn("t", t)
    return out.select(F.col("n_pairs").cast("long").alias("n_pairs"), "mean_diff", "t",
                      F.when(F.col("t").isNotNull(), t_p_value(F.col("t"), F.col("n_pairs") - 1)).alias("p_value"))


def score_goodness_of_fit(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1",
                          lam: float = 2.0 / 3.0, bins: int = 10) -> DataFrame:
    """Cressie-Read power divergence of observed bad counts against summed scores per bin."""
    rows = _scored(spark, sf_dir, model)
    b = F.greatest(F.ceil(F.col("score") * bins) - 1, F.lit(0)).cast("int")
    per = rows.groupBy(b.alias("bin")).agg(F.sum("label").alias("obs"), F.sum("score").alias("exp"))
    used = per.filter(F.col("exp") > 0)
    term = F.col("obs") * (F.pow(F.col("obs") / F.col("exp"), F.lit(lam)) - 1)
    stat = used.agg(F.count(F.lit(1)).alias("bins_used"),
                    (F.lit(2.0 / (lam * (lam + 1))) * F.sum(term)).alias("stat"))
    ks = auc_ks(class_counts(rows, "score", "label")).select("ks")
    n = rows.agg(F.count(F.lit(1)).alias("n"))
    out = n.withColumn("_g", F.lit(0)).join(stat.withColumn("_g", F.lit(0)), "_g").join(
        ks.withColumn("_g", F.lit(0)), "_g").drop("_g")
    return out.select(F.col("n").cast("long").alias("n"), F.col("bins_used").cast("int").alias("bins_used"),
                      "stat", (F.col("bins_used") - 1).cast("int").alias("df"), "ks")


def key_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    keys = read_table(spark, sf_dir, "predictions").select("app_id").distinct()
    cur = load_current_applications(spark, sf_dir).select("app_id", "status", "amount",
                                                          F.lit(True).alias("found"))
    out = keys.join(cur, "app_id", "left")
    return out.select("app_id", F.coalesce("found", F.lit(False)).alias("found"), "status", "amount")


EXPORT_SCHEMA = StructType([StructField("id", LongType()), StructField("score", DoubleType()),
                            StructField("realVal", IntegerType())])


def scores_export(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1",
                  out_dir: str | None = None) -> DataFrame:
    """Write one model's scores (id, score, realVal) as CSV with a header; return the file read back."""
    preds = read_table(spark, sf_dir, "predictions").filter(F.col("model") == model).dropDuplicates(["pred_id"])
    usable = F.when(not_nan(F.col("score")), F.col("score"))
    per_app = preds.groupBy("app_id").agg(F.avg(usable).alias("score"))
    cur = load_current_applications(spark, sf_dir).select("app_id", "target")
    table = per_app.join(cur, "app_id", "left").select(
        F.col("app_id").alias("id"), "score", F.col("target").alias("realVal"))
    path = out_dir or scratch_path(spark, "scores_export")
    write_csv(table, path)
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)


def population_diff(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1",
                    cutoff: float = 0.2) -> DataFrame:
    """Applications scored at or below ``cutoff`` ('low') against the rest, column by column."""
    from modelyard.operators.longform import numeric_long
    from modelyard.operators.ordering import exact_quantiles
    from modelyard.tables import numeric_columns

    preds = distinct_predictions(read_table(spark, sf_dir, "predictions"), model)
    mean_score = preds.groupBy("app_id").agg(F.avg("score").alias("_score"))
    cur = load_current_applications(spark, sf_dir)
    features = numeric_columns(cur, exclude=("app_id", "customer_id", "partner_id"))
    joined = cur.join(mean_score, "app_id").withColumn(
        "grp", F.when(F.col("_score") <= cutoff, "low").otherwise("high"))
    long = numeric_long(joined, features, ids=["grp"])
    tests = two_sample(long, ["feature"], "grp", "value", first="low")
    nulls = long.groupBy("feature").agg(
        F.count_if(F.col("value").isNull() & (F.col("grp") == "low")).cast("long").alias("null_low"),
        F.count_if(F.col("value").isNull() & (F.col("grp") == "high")).cast("long").alias("null_high"))
    med = exact_quantiles(long, "value", [0.5], by=["feature", "grp"]).groupBy("feature").agg(
        F.max(F.when(F.col("grp") == "low", F.col("q"))).alias("median_low"),
        F.max(F.when(F.col("grp") == "high", F.col("q"))).alias("median_high"))
    out = nulls.join(tests, "feature", "left").join(med, "feature", "left")
    return out.select("feature", F.col("mean_a").alias("mean_low"), F.col("mean_b").alias("mean_high"),
                      "median_low", "median_high", "null_low", "null_high", "ks", "ks_p", "t", "t_p"
                      ).orderBy(F.col("ks_p").desc_nulls_last(), F.col("ks").asc_nulls_last())


# Reference SQL (DuckDB dialect) for the log loss above; tests compare the two.
LOG_LOSS_SQL = f"""
WITH cur AS ({CURRENT_APPLICATIONS_SQL}),
     p AS (SELECT DISTINCT ON (pred_id) * FROM predictions WHERE score IS NOT NULL AND NOT isnan(score)),
     r AS (SELECT p.model, cur.target AS y, least(greatest(p.score, 1e-15), 1 - 1e-15) AS s
           FROM p JOIN cur USING (app_id) WHERE cur.target IS NOT NULL)
SELECT model, count(*) AS n, avg(-(y * ln(s) + (1 - y) * ln(1 - s))) AS log_loss FROM r GROUP BY model ORDER BY model
"""
