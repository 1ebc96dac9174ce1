"""Credit-model workflows on MLlib: time-split training with a saved model and a
run-log entry, importances, tree and logistic baselines over null fills,
out-of-fold scores, fit-save-reload scoring, and boosting variants.

The modelling table is the current applications with a known target in time
order (created_at, app_id); hold-out rows never take part in any fit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.functions.keyed_random import poisson_one
from modelyard.operators import models as M
from modelyard.operators.curves import auc_ks, class_counts
from modelyard.operators.encode import apply_fills, ceil_share
from modelyard.operators.logistic import fit_ridge_logistic, linear_score
from modelyard.operators.ordering import with_positions
from modelyard.operators.split import fold_of_position
from modelyard.session import materialize, scratch_path
from modelyard.sinks import publish_table
from modelyard.sources.run_log import RunLog
from modelyard.tables import load_current_applications, numeric_columns, time_order

ID_COLUMNS = ("app_id", "customer_id", "partner_id")
# Categorical inputs of the boosted model (promo_code is empty and must come out useless).
MODEL_CATEGORICALS = ["channel", "device_os", "promo_code"]


def model_numeric(cur: DataFrame) -> list[str]:
    """Numeric columns except ids, the labels and the amount copy."""
    return numeric_columns(cur, exclude=(*ID_COLUMNS, "amount_usd", "recovered_amount", "target"))


def time_split(spark: SparkSession, sf_dir: str, train_share: float = 0.7) -> tuple[DataFrame, list[str]]:
    """Labelled current applications with ``is_train`` (first ceil(p n) in time order) and ``label``."""
    cur = load_current_applications(spark, sf_dir).filter(F.col("target").isNotNull())
    numeric = model_numeric(cur)
    ranked = with_positions(cur.select("app_id", "created_at", "target", *numeric, *MODEL_CATEGORICALS), time_order())
    n = ranked.count()
    cut = ceil_share(n, train_share)
    out = ranked.withColumn("is_train", F.col("position") < cut).withColumn("label", F.col("target").cast("double"))
    return materialize(out), numeric


def _stage_path(model_path: str, model: PipelineModel, index: int) -> str:
    width = len(str(len(model.stages)))
    return f"{model_path.rstrip('/')}/stages/{index:0{width}d}_{model.stages[index].uid}"


def train_credit_model(spark: SparkSession, sf_dir: str, out_root: str, max_iter: int = 30):
    rows, numeric = time_split(spark, sf_dir, 0.7)
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "target", "label", "position"])
    data = prep.rows
    model = M.fit_pipeline(data.filter("is_train"), prep.numeric, prep.categorical, M.gbt(seed=0, max_iter=max_iter))
    model_path = f"{out_root}/model"
    model.write().save(model_path)
    scored = M.positive_probability(model.transform(data.filter(~F.col("is_train"))))
    holdout = materialize(scored.select("app_id", F.col("target").cast("int").alias("target"),
                                        F.lit("holdout").alias("split"), "score"))
    importances = M.importance_table(spark, _stage_path(model_path, model, len(model.stages) - 1),
                                     prep.feature_names)
    return model, model_path, holdout, importances, prep


def credit_model_training(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Clean, split by time, train, score the hold-out, report importances and log the run."""
    out_root = out_root or scratch_path(spark, "credit_model")
    model, model_path, holdout, importances, prep = train_credit_model(spark, sf_dir, out_root)
    publish_table(holdout, f"{out_root}/holdout_scores")
    publish_table(importances, f"{out_root}/importances")
    auc = M.auc_value(holdout, "score", "target")
    imp = importances.collect()
    run = spark.createDataFrame(
        [(int(dt.datetime.now(dt.timezone.utc).timestamp() * 1e6), dt.datetime.now(dt.timezone.utc), "credit_model",
          None, "gbt", f"GBT on {len(prep.feature_names)} features", None, "hold-out AUC",
          prep.feature_names, [(r["feature"], int(r["splits"]), float(r["gain_pct"])) for r in imp],
          [("maxIter", "30"), ("maxDepth", "4"), ("stepSize", "0.1"), ("model_path", model_path)],
          (None, auc, None, None, None))],
        "run_id bigint, logged_at timestamp, experiment string, checkpoint int, model_type string, "
        "model_description string, comment string, goal string, features array<string>, "
        "importances array<struct<feature:string,splits:int,gain:double>>, "
        "params array<struct<name:string,value:string>>, "
        "metrics struct<auc_train:double,auc_test:double,logloss:double,kappa:double,mse:double>")
    RunLog(spark, f"{out_root}/run_log").append(run)
    return holdout


def feature_importance(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    _, _, _, importances, _ = train_credit_model(spark, sf_dir, out_root or scratch_path(spark, "importance"))
    return importances


# Null fills compared by the baselines.
BASELINE_FILLS = ["-1", "0", "-999", "mean", "median", "max_plus_one"]


def _filled(rows: DataFrame, numeric: list[str], fill: str) -> DataFrame:
    method = {"mean": "mean", "median": "median", "max_plus_one": "max_plus_one"}.get(fill)
    prep = M.prepare(rows, "is_train", numeric, (), fill=method if method else float(fill),
                     keep=["app_id", "label"])
    vec = VectorAssembler(inputCols=numeric, outputCol="features").transform(prep.rows)
    return materialize(vec.select("app_id", "label", "is_train", "features"))


def tree_baseline(spark: SparkSession, sf_dir: str, depths: range = range(1, 8)) -> DataFrame:
    """Hold-out AUC per depth and null fill; one tree is grown per fill and read at every depth."""
    rows, numeric = time_split(spark, sf_dir, 0.7)
    out = []
    for fill in BASELINE_FILLS:
        data = _filled(rows, numeric, fill)
        train, test = data.filter("is_train"), data.filter(~F.col("is_train"))
        model = DecisionTreeClassifier(labelCol="label", maxDepth=max(depths), seed=0, leafCol="leaf").fit(train)
        path = scratch_path(spark, "tree")
        model.write().save(path)
        scores = M.leaf_scores(path, spark, depths)
        for r in model.transform(test).groupBy("leaf", "label").count().collect():
            out.extend((depth, fill, scores[depth][int(r["leaf"])], r["label"], r["count"]) for depth in depths)
    scored = spark.createDataFrame(out, "max_depth int, fill string, score double, label double, n long")
    aucs = auc_ks(class_counts(scored, "score", "label", by=["max_depth", "fill"], weight="n"), by=["max_depth", "fill"])
    grid = spark.createDataFrame([(d, f) for f in BASELINE_FILLS for d in depths], "max_depth int, fill string")
    return grid.join(aucs, ["max_depth", "fill"], "left").select("max_depth", "fill", "auc")


# Inverse regularisation strengths of the logistic baseline.
LOGISTIC_CS = [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]


def logistic_baseline(spark: SparkSession, sf_dir: str, eps: float = 1e-15) -> DataFrame:
    """Penalty 1/C on squared weights of the summed loss; the models of all C of a fill are fitted together."""
    rows, numeric = time_split(spark, sf_dir, 0.7)
    parts = []
    for fill in BASELINE_FILLS:
        data = _filled(rows, numeric, fill)
        scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(data.filter("is_train"))
        scaled = materialize(scaler.transform(data).select("is_train", "label", vector_to_array("scaled").alias("x")))
        weights = fit_ridge_logistic(scaled.filter("is_train"), "x", "label", [1.0 / c for c in LOGISTIC_CS])
        scores = F.array(*[F.lit(1.0) / (1 + F.exp(-linear_score("x", w))) for w in weights])
        parts.append(scaled.filter(~F.col("is_train")).select(F.lit(fill).alias("fill"), "label", F.posexplode(scores).alias("place", "score")))
    scored = materialize(reduce(DataFrame.unionByName, parts))
    p = F.least(F.greatest(F.col("score"), F.lit(eps)), F.lit(1 - eps))
    losses = scored.groupBy("place", "fill").agg(
        F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("log_loss"))
    aucs = M.holdout_auc(scored, by=["place", "fill"])
    grid = spark.createDataFrame([(i, c, fill) for fill in BASELINE_FILLS for i, c in enumerate(LOGISTIC_CS)],
                                 "place int, c double, fill string")
    return (grid.join(aucs, ["place", "fill"], "left").join(losses, ["place", "fill"], "left")
            .select("c", "fill", "auc", "log_loss"))


def out_of_fold_scores(spark: SparkSession, sf_dir: str, k: int = 5, seeds: tuple[int, ...] = (0, 1, 2),
                       max_iter: int = 20) -> DataFrame:
    """Every labelled application scored once per seed by a model trained without its fold."""
    rows, numeric = time_split(spark, sf_dir, 1.0)
    n = rows.count()
    rows = rows.withColumn("fold", fold_of_position(F.col("position"), n, k))
    parts = []
    for f in range(k):
        # Fills and codes are learned without the fold that is scored.
        prep = M.prepare(rows.withColumn("is_train", F.col("fold") != f), "is_train", numeric, MODEL_CATEGORICALS,
                         keep=["app_id", "label", "fold"])
        data = materialize(prep.rows)
        for seed in seeds:
            model = M.fit_pipeline(data.filter(F.col("fold") != f), prep.numeric, prep.categorical,
                                   M.gbt(seed=seed, max_iter=max_iter))
            scored = M.positive_probability(model.transform(data.filter(F.col("fold") == f)))
            parts.append(materialize(scored.select(F.lit(seed).cast("int").alias("seed"), "app_id",
                                                   F.col("fold").cast("int").alias("fold"), "score")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fit_save_score(spark: SparkSession, sf_dir: str, train_share: float = 0.8, extra_seeds: int = 1,
                   out_root: str | None = None) -> DataFrame:
    """Fit on the leading share (plus extra seeds), save, reload, and score every current application."""
    out_root = out_root or scratch_path(spark, "fit_save_score")
    rows, numeric = time_split(spark, sf_dir, train_share)
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "label"])
    paths = []
    for seed in range(1 + extra_seeds):
        model = M.fit_pipeline(prep.rows.filter("is_train"), prep.numeric, prep.categorical, M.gbt(seed=seed))
        path = f"{out_root}/model_seed{seed}"
        model.write().save(path)
        paths.append(path)
    train_ids = rows.select("app_id", "is_train")
    cur = load_current_applications(spark, sf_dir).select("app_id", *numeric, *MODEL_CATEGORICALS)
    all_rows = apply_fills(cur, prep.fills, keep=["app_id", *MODEL_CATEGORICALS])
    scores = None
    for i, path in enumerate(paths):
        reloaded = PipelineModel.load(path)
        s = M.positive_probability(reloaded.transform(all_rows)).select("app_id", F.col("score").alias(f"s{i}"))
        scores = s if scores is None else scores.join(s, "app_id")
    avg = sum((F.col(f"s{i}") for i in range(len(paths))), F.lit(0.0)) / len(paths)
    out = scores.join(train_ids, "app_id", "left").select(
        "app_id", F.coalesce(F.col("is_train"), F.lit(False)).alias("is_train"), avg.alias("score"))
    return out


def bootstrap_weight_col(key: str, seed: int, replicate: int):
    return poisson_one(seed, replicate, F.col(key)).cast("double")


# ------------------------------------------------------------------ boosting variants

def _prepared_split(spark: SparkSession, sf_dir: str, train_share: float = 0.7):
    rows, numeric = time_split(spark, sf_dir, train_share)
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "label", "position"])
    return materialize(prep.rows), prep


def bagged_boosting(spark: SparkSession, sf_dir: str, extra_runs: int = 3, step_without_bagging: int = 3,
                    max_iter: int = 20, seed: int = 42) -> DataFrame:
    """One model plus extra seeds; runs are trained on Poisson bootstraps except every third.

    Rows: each run's hold-out AUC, then the AUC of the averaged score ('average').
    """
    data, prep = _prepared_split(spark, sf_dir)
    train, test = data.filter("is_train"), data.filter(~F.col("is_train"))
    scores, out = None, []
    for run in range(1 + extra_runs):
        bagged = run % step_without_bagging != 0
        tr = train.withColumn("w", bootstrap_weight_col("app_id", seed, run) if bagged else F.lit(1.0))
        model = M.fit_pipeline(tr, prep.numeric, prep.categorical,
                               M.gbt(seed=seed + run, max_iter=max_iter, weight_col="w"))
        s = materialize(M.positive_probability(model.transform(test)).select("app_id", "label", F.col("score").alias(f"s{run}")))
        out.append((str(run), seed + run, bagged, M.auc_value(s, f"s{run}")))
        scores = s if scores is None else scores.join(s.drop("label"), "app_id")
    avg = sum((F.col(f"s{r}") for r in range(1 + extra_runs)), F.lit(0.0)) / (1 + extra_runs)
    out.append(("average", None, None, M.auc_value(scores.withColumn("score", avg))))
    return spark.createDataFrame(out, "run string, seed int, bagged boolean, auc double")


def early_stop_boosting(spark: SparkSession, sf_dir: str, train_share: float = 0.7, valid_share: float = 0.15,
                        max_iter: int = 100, tol: float = 0.001) -> DataFrame:
    """Train on the first period, stop on the next (validation) period, score the out-of-time rest.

    MLlib stops when the validation error improves by less than ``tol``, not after
    a fixed patience.  Categorical features are indexed.
    """
    rows, numeric = time_split(spark, sf_dir, train_share)
    n = rows.count()
    v_end = ceil_share(n, train_share + valid_share)
    rows = rows.withColumn("period", F.when(F.col("is_train"), "train")
                           .when(F.col("position") < v_end, "validation").otherwise("out_of_time"))
    rows = rows.withColumn("is_fit", F.col("period") != "out_of_time").withColumn(
        "is_val", F.col("period") == "validation")
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "label", "period", "is_val", "is_fit"])
    data = materialize(prep.rows)
    est = M.gbt(max_iter=max_iter)
    est = est.setValidationIndicatorCol("is_val")
    est._set(validationTol=tol)
    model = M.fit_pipeline(data.filter("is_fit"), prep.numeric, prep.categorical, est)
    n_trees = len(model.stages[-1].trees)
    scored = M.positive_probability(model.transform(data))
    res = M.holdout_auc(scored, by=["period"])
    return res.select("period", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc",
                      F.lit(n_trees).alias("n_trees")).orderBy("period")


def _fold_auc(data: DataFrame, prep, k: int, seed: int, max_iter: int) -> float:
    aucs = []
    for f in range(k):
        model = M.fit_pipeline(data.filter(F.col("fold") != f), prep.numeric, prep.categorical,
                               M.gbt(seed=seed, max_iter=max_iter, weight_col="w"))
        aucs.append(M.auc_value(M.positive_probability(model.transform(data.filter(F.col("fold") == f)))))
    got = [a for a in aucs if a is not None]
    return sum(got) / len(got) if got else None


def gated_bagging(spark: SparkSession, sf_dir: str, members: int = 3, k: int = 5, min_auc: float = 0.55,
                  max_iter: int = 10, longer: float = 1.2, seed: int = 42) -> DataFrame:
    """Bootstrap members kept when their k-fold AUC beats ``min_auc``; kept ones are retrained
    ``longer`` times as many rounds and averaged on the hold-out.  Folds follow the row key,
    so all copies of a row stay in one fold."""
    data, prep = _prepared_split(spark, sf_dir)
    train = data.filter("is_train")
    n = train.count()
    train = train.withColumn("fold", fold_of_position(F.col("position"), n, k))
    test = data.filter(~F.col("is_train"))
    out, kept_scores = [], []
    for m in range(members):
        tr = materialize(train.withColumn("w", bootstrap_weight_col("app_id", seed, m)))
        cv = _fold_auc(tr, prep, k, seed + m, max_iter)
        keep = cv is not None and cv > min_auc
        hold = None
        if keep:
            model = M.fit_pipeline(tr, prep.numeric, prep.categorical,
                                   M.gbt(seed=seed + m, max_iter=int(round(max_iter * longer)), weight_col="w"))
            s = materialize(M.positive_probability(model.transform(test)).select("app_id", "label",
                                                                                 F.col("score").alias(f"s{m}")))
            hold = M.auc_value(s, f"s{m}")
            kept_scores.append(s)
        out.append((f"member_{m}", cv, keep, hold))
    if kept_scores:
        joined = kept_scores[0]
        for s in kept_scores[1:]:
            joined = joined.join(s.drop("label"), "app_id")
        cols = [c for c in joined.columns if c.startswith("s") and c[1:].isdigit()]
        avg = sum((F.col(c) for c in cols), F.lit(0.0)) / len(cols)
        out.append(("average", None, True, M.auc_value(joined.withColumn("score", avg))))
    return spark.createDataFrame(out, "member string, cv_auc double, kept boolean, holdout_auc double")


# Column sets of the feature-set ensemble.
FEATURE_SETS = {
    "bureau": ["bureau_score", "bureau_inq_6m", "util_ratio"],
    "applicant": ["income", "balance", "age", "n_prev_apps"],
    "loan": ["amount", "term_months", "form_version"],
}


def feature_set_ensemble(spark: SparkSession, sf_dir: str, max_iter: int = 20) -> DataFrame:
    data, prep = _prepared_split(spark, sf_dir)
    train, test = data.filter("is_train"), data.filter(~F.col("is_train"))
    out, joined = [], None
    for name, cols in FEATURE_SETS.items():
        model = M.fit_pipeline(train, cols, [], M.gbt(max_iter=max_iter))
        s = materialize(M.positive_probability(model.transform(test)).select("app_id", "label", F.col("score").alias(name)))
        out.append((name, ",".join(cols), M.auc_value(s, name)))
        joined = s if joined is None else joined.join(s.drop("label"), "app_id")
    avg = sum((F.col(n) for n in FEATURE_SETS), F.lit(0.0)) / len(FEATURE_SETS)
    out.append(("average", None, M.auc_value(joined.withColumn("score", avg))))
    return spark.createDataFrame(out, "member string, columns string, auc double")


def best_rounds_cv(spark: SparkSession, sf_dir: str, k: int = 6, repeats: int = 1, max_rounds: int = 60,
                   patience: int = 30, last_periods: int | None = None) -> DataFrame:
    """Best number of rounds per fold: the minimum of the validation log-loss curve, stopping
    after ``patience`` rounds without improvement.  With ``last_periods`` only the last
    contiguous folds are validated."""
    from pyspark.ml.classification import GBTClassificationModel

    data, prep = _prepared_split(spark, sf_dir, 1.0)
    n = data.count()
    out = []
    for rep in range(repeats):
        if rep == 0:
            folded = data.withColumn("fold", fold_of_position(F.col("position"), n, k))
        else:
            from modelyard.functions.keyed_random import uniform
            ranked = with_positions(data.withColumn("_u", uniform(rep, F.col("app_id"))), [F.col("_u"), F.col("app_id")],
                                    name="_p")
            folded = ranked.withColumn("fold", fold_of_position(F.col("_p"), n, k))
        folds = range(k - last_periods, k) if last_periods else range(k)
        for f in folds:
            model = M.fit_pipeline(folded.filter(F.col("fold") != f), prep.numeric, prep.categorical,
                                   M.gbt(seed=rep, max_iter=max_rounds))
            gbt_model: GBTClassificationModel = model.stages[-1]
            valid = model.transform(folded.filter(F.col("fold") == f))
            curve = gbt_model.evaluateEachIteration(valid)
            best_i, best, since = 0, float("inf"), 0
            for i, loss in enumerate(curve):
                if loss < best:
                    best_i, best, since = i, loss, 0
                else:
                    since += 1
                    if since >= patience:
                        break
            out.append((rep, f, best_i + 1, float(best), len(curve)))
    return spark.createDataFrame(out, "repeat int, fold int, best_rounds int, best_loss double, rounds int")


def _split_counts(spark: SparkSession, model: PipelineModel, names: list[str], root: str) -> DataFrame:
    path = f"{root}/model"
    model.write().save(path)
    return M.importance_table(spark, _stage_path(path, model, len(model.stages) - 1), names)


def cv_feature_usage_table(spark: SparkSession, data: DataFrame, numeric: list[str], categorical: list[str],
                           k: int = 5, monitor_last: int = 3, threshold_useless: int = 3, max_iter: int = 15,
                           split_useless_bottom: int = 0) -> tuple[DataFrame, list[float]]:
    """Expanding-window time CV: fold f (f >= 1) trains on folds before it and validates on f.

    Features with no split (or fewer than ``threshold_useless``) in every one of the last
    ``monitor_last`` folds are flagged; each list is intersected separately.
    """
    n = data.count()
    folded = materialize(data.withColumn("fold", fold_of_position(F.col("position"), n, k)))
    names = numeric + categorical
    parts, aucs = [], []
    for f in range(1, k):
        model = M.fit_pipeline(folded.filter(F.col("fold") < f), numeric, categorical, M.gbt(max_iter=max_iter))
        aucs.append(M.auc_value(M.positive_probability(model.transform(folded.filter(F.col("fold") == f)))))
        imp = _split_counts(spark, model, names, scratch_path(spark, "cv_model"))
        parts.append(materialize(imp.select("feature", "splits", F.lit(f).alias("fold"))))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    table = allp.groupBy("feature").agg(
        F.sum("splits").alias("splits_total"),
        F.bool_and(F.when(F.col("fold") >= k - monitor_last, F.col("splits") <= split_useless_bottom))
        .alias("useless_last"),
        F.bool_and(F.when(F.col("fold") >= k - monitor_last, F.col("splits") < threshold_useless))
        .alias("almost_useless_last"))
    return table, aucs


def cv_feature_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    data, prep = _prepared_split(spark, sf_dir, 1.0)
    table, aucs = cv_feature_usage_table(spark, data, prep.numeric, prep.categorical)
    fold_aucs = F.array(*[F.lit(a) for a in aucs])
    return table.withColumn("fold_aucs", fold_aucs).orderBy("feature")


def feature_elimination(spark: SparkSession, sf_dir: str, max_rounds: int = 3) -> DataFrame:
    """Repeat the time CV, dropping features useless in all monitored folds, until none are."""
    data, prep = _prepared_split(spark, sf_dir, 1.0)
    numeric, categorical = list(prep.numeric), list(prep.categorical)
    out = []
    for rnd in range(max_rounds):
        table, aucs = cv_feature_usage_table(spark, data, numeric, categorical)
        useless = sorted(r["feature"] for r in table.filter("useless_last").collect())
        got = [a for a in aucs if a is not None]
        out.append((rnd, len(numeric) + len(categorical), sum(got) / len(got) if got else None, useless))
        if not useless:
            break
        numeric = [c for c in numeric if c not in useless]
        categorical = [c for c in categorical if c not in useless]
        if not numeric and not categorical:
            break
    return spark.createDataFrame(out, "round int, n_features int, mean_auc double, dropped array<string>")


def _sampled_settings(n: int, seed: int) -> list[dict]:
    import random

    rng = random.Random(seed)
    return [{"maxDepth": rng.randint(2, 6), "stepSize": round(rng.uniform(0.05, 0.3), 3),
             "subsamplingRate": round(rng.uniform(0.6, 1.0), 2), "maxIter": rng.randint(3, 12),
             "minInstancesPerNode": rng.choice([1, 5, 20])} for _ in range(n)]


def random_search(spark: SparkSession, sf_dir: str, n_settings: int = 50, k: int = 5, share: float = 0.8,
                  seed: int = 42, parallelism: int = 8) -> DataFrame:
    """Sampled settings scored by k-fold AUC on the leading share; the best is refit and scored on the rest."""
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

    rows, numeric = time_split(spark, sf_dir, share)
    n = rows.filter("is_train").count()
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "label", "position"])
    data = materialize(prep.rows.withColumn("fold", fold_of_position(F.col("position"), n, k)))
    est = M.gbt()
    pipe = Pipeline(stages=[*M.feature_stages(prep.numeric, prep.categorical), est])
    settings = _sampled_settings(n_settings, seed)
    grid = []
    for s in settings:
        pm = ParamGridBuilder()
        for name, v in s.items():
            pm = pm.addGrid(est.getParam(name), [v])
        grid.extend(pm.build())
    # rawPrediction ranks like the probability, so this is the exact (un-binned) ROC AUC
    ev = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC", numBins=0)
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, evaluator=ev, foldCol="fold", numFolds=k,
                        parallelism=parallelism, seed=seed)
    fitted = cv.fit(data.filter("is_train"))
    best = int(max(range(len(fitted.avgMetrics)), key=lambda i: fitted.avgMetrics[i]))
    hold = M.auc_value(M.positive_probability(fitted.bestModel.transform(data.filter(~F.col("is_train")))))
    out = [(i, s["maxDepth"], s["stepSize"], s["subsamplingRate"], s["maxIter"], s["minInstancesPerNode"],
            float(fitted.avgMetrics[i]), i == best, hold if i == best else None) for i, s in enumerate(settings)]
    return spark.createDataFrame(out, "setting int, max_depth int, step_size double, subsample double, "
                                      "max_iter int, min_instances int, cv_auc double, best boolean, "
                                      "holdout_auc double").orderBy(F.col("cv_auc").desc())


def penalized_search(spark: SparkSession, sf_dir: str, trials: int = 6, k: int = 3, penalty: float = 0.05,
                     seed: int = 42) -> DataFrame:
    """Sequential search maximising test AUC - penalty x (train AUC - test AUC).

    The next trial perturbs the best setting so far; every trial is appended to a
    run log that starts from the existing runs.
    """
    import random

    rows, numeric = time_split(spark, sf_dir, 1.0)
    n = rows.count()
    prep = M.prepare(rows, "is_train", numeric, MODEL_CATEGORICALS, keep=["app_id", "label", "position"])
    data = materialize(prep.rows.withColumn("fold", fold_of_position(F.col("position"), n, k)))
    log = RunLog(spark, scratch_path(spark, "search_log"))
    from modelyard.tables import read_table

    log.append(read_table(spark, sf_dir, "model_runs"))
    rng = random.Random(seed)
    best, best_obj, out = {"maxDepth": 3, "stepSize": 0.1, "maxIter": 10}, None, []
    for t in range(trials):
        cand = dict(best)
        if t:
            cand["maxDepth"] = min(6, max(2, cand["maxDepth"] + rng.choice([-1, 1])))
            cand["stepSize"] = round(min(0.3, max(0.03, cand["stepSize"] * rng.choice([0.7, 1.4]))), 3)
            cand["maxIter"] = min(30, max(5, cand["maxIter"] + rng.choice([-5, 5])))
        tr_aucs, te_aucs = [], []
        for f in range(k):
            est = M.gbt(seed=seed, max_iter=cand["maxIter"], max_depth=cand["maxDepth"], step=cand["stepSize"])
            model = M.fit_pipeline(data.filter(F.col("fold") != f), prep.numeric, prep.categorical, est)
            tr_aucs.append(M.auc_value(M.positive_probability(model.transform(data.filter(F.col("fold") != f)))))
            te_aucs.append(M.auc_value(M.positive_probability(model.transform(data.filter(F.col("fold") == f)))))
        tr, te = sum(tr_aucs) / k, sum(te_aucs) / k
        obj = te - penalty * (tr - te)
        if best_obj is None or obj > best_obj:
            best, best_obj = cand, obj
        out.append((t, cand["maxDepth"], cand["stepSize"], cand["maxIter"], tr, te, obj))
        run = spark.createDataFrame(
            [(10 ** 15 + t, dt.datetime.now(dt.timezone.utc), "penalized_search", t, "gbt",
              [(k_, str(v)) for k_, v in cand.items()], (tr, te, None, None, None))],
            "run_id bigint, logged_at timestamp, experiment string, checkpoint int, model_type string, "
            "params array<struct<name:string,value:string>>, "
            "metrics struct<auc_train:double,auc_test:double,logloss:double,kappa:double,mse:double>")
        existing = log.read()
        log.append(run.select(*[F.col(c) if c in run.columns else F.lit(None).cast(dict(existing.dtypes)[c]).alias(c)
                                for c in existing.columns if c not in ("n_features", "n_params")]))
    return spark.createDataFrame(out, "trial int, max_depth int, step_size double, max_iter int, "
                                      "train_auc double, test_auc double, objective double")


def _r2(scored: DataFrame, label: str = "label", pred: str = "prediction") -> float | None:
    row = scored.agg(F.sum((F.col(label) - F.col(pred)) ** 2).alias("sse"), F.var_pop(label).alias("v"),
                     F.count(F.lit(1)).alias("n")).collect()[0]
    if not row["n"] or not row["v"]:
        return None
    return 1 - row["sse"] / (row["v"] * row["n"])


def _regression_data(spark: SparkSession, sf_dir: str):
    cur = load_current_applications(spark, sf_dir).filter(F.col("recovered_amount").isNotNull())
    numeric = model_numeric(cur)
    rows = cur.select("app_id", *numeric, F.col("recovered_amount").cast("double").alias("label"),
                      F.lit(True).alias("is_train"))
    prep = M.prepare(rows, "is_train", numeric, (), keep=["app_id", "label"])
    vec = VectorAssembler(inputCols=numeric, outputCol="features").transform(prep.rows)
    return materialize(vec.select("app_id", "label", "features"))


def regression_tree_baseline(spark: SparkSession, sf_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five-fold R-squared and the in-sample fit of a depth-5 tree with leaves of 20 or more rows."""
    from pyspark.ml.regression import DecisionTreeRegressor

    from modelyard.operators.split import stratified_kfold

    data = _regression_data(spark, sf_dir)
    folded = materialize(stratified_kfold(data.withColumn("_one", F.lit(1)), "app_id", "_one", k, seed))
    out = []
    for f in range(k):
        est = DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=20, seed=seed)
        model = est.fit(folded.filter(F.col("fold") != f))
        out.append((str(f), _r2(model.transform(folded.filter(F.col("fold") == f)))))
    final = DecisionTreeRegressor(maxDepth=5, minInstancesPerNode=20, seed=seed).fit(data)
    out.append(("final", _r2(final.transform(data))))
    return spark.createDataFrame(out, "fold string, r2 double")


def param_sweep_test(spark: SparkSession, sf_dir: str, values: tuple[int, ...] = (3, 7), baseline: int = 5,
                     repeats: int = 10, k: int = 5) -> DataFrame:
    """Per tree depth: R-squared over repeats x folds and a paired t-test against the baseline depth."""
    from pyspark.ml.regression import DecisionTreeRegressor

    from modelyard.functions.distributions import t_two_sided_p
    from modelyard.operators.split import stratified_kfold

    data = _regression_data(spark, sf_dir).withColumn("_one", F.lit(1))
    scores: dict[int, list[float]] = {v: [] for v in (baseline, *values)}
    for rep in range(repeats):
        folded = materialize(stratified_kfold(data, "app_id", "_one", k, seed=rep))
        for f in range(k):
            tr, te = folded.filter(F.col("fold") != f), folded.filter(F.col("fold") == f)
            for depth in scores:
                r2 = _r2(DecisionTreeRegressor(maxDepth=depth, minInstancesPerNode=20, seed=rep).fit(tr).transform(te))
                scores[depth].append(r2 if r2 is not None else float("nan"))
    import math

    out = []
    for depth in values:
        d = [a - b for a, b in zip(scores[depth], scores[baseline]) if not (math.isnan(a) or math.isnan(b))]
        m = sum(d) / len(d) if d else None
        sd = (sum((x - m) ** 2 for x in d) / (len(d) - 1)) ** 0.5 if len(d) > 1 else None
        t = m / (sd / len(d) ** 0.5) if sd else None
        out.append((depth, sum(scores[depth]) / len(scores[depth]), baseline,
                    sum(scores[baseline]) / len(scores[baseline]), len(d), t,
                    t_two_sided_p(t, len(d) - 1) if t is not None else None))
    return spark.createDataFrame(out, "max_depth int, mean_r2 double, baseline_depth int, baseline_r2 double, "
                                      "n_pairs int, t double, p_value double")


def mlp_baseline(spark: SparkSession, sf_dir: str, train_share: float = 0.8, hidden: tuple[int, ...] = (16, 8),
                 max_iter: int = 100, seed: int = 42) -> DataFrame:
    """Median fills and scaling fitted on the leading 80%, a small dense network, hold-out AUC."""
    from pyspark.ml.classification import MultilayerPerceptronClassifier

    rows, numeric = time_split(spark, sf_dir, train_share)
    data = _filled(rows, numeric, "median")
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(
        data.filter("is_train"))
    scaled = materialize(scaler.transform(data).select("app_id", "label", "is_train", F.col("scaled").alias("features")))
    mlp = MultilayerPerceptronClassifier(labelCol="label", layers=[len(numeric), *hidden, 2], maxIter=max_iter,
                                         seed=seed)
    model = mlp.fit(scaled.filter("is_train"))
    scored = M.positive_probability(model.transform(scaled))
    res = M.holdout_auc(scored.withColumn("split", F.when(F.col("is_train"), "train").otherwise("holdout")),
                        by=["split"])
    return res.select("split", (F.col("n_pos") + F.col("n_neg")).alias("n"), "auc").orderBy("split")


def calibrate_scores(spark: SparkSession, sf_dir: str, model: str = "gbt_bag_v1") -> DataFrame:
    """Isotonic and sigmoid calibration fitted on the earlier half of the scores (by score time),
    evaluated on the later half: Brier score, log loss and AUC before and after."""
    from pyspark.ml.regression import IsotonicRegression

    from modelyard.tables import labelled_scores, read_table

    rows = labelled_scores(read_table(spark, sf_dir, "predictions"), load_current_applications(spark, sf_dir), model)
    ranked = with_positions(rows.select("pred_id", "scored_at", "score", F.col("label").cast("double").alias("label")),
                            [F.col("scored_at"), F.col("pred_id")])
    n = ranked.count()
    data = materialize(VectorAssembler(inputCols=["score"], outputCol="features").transform(
        ranked.withColumn("is_fit", F.col("position") < n // 2)))
    fit, ev = data.filter("is_fit"), data.filter(~F.col("is_fit"))
    iso = IsotonicRegression(labelCol="label", featuresCol="features", isotonic=True).fit(fit)
    platt = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.0).fit(fit)
    variants = {
        "raw": ev.withColumn("p", F.col("score")),
        "isotonic": iso.transform(ev).withColumn("p", F.col("prediction")),
        "sigmoid": M.positive_probability(platt.transform(ev)).withColumn("p", F.col("score")),
    }
    out = []
    eps = 1e-15
    for name, df in variants.items():
        p = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
        row = df.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("p") - F.col("label")) ** 2).alias("brier"),
                     F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))).alias("ll")).collect()[0]
        out.append((name, row["n"], row["brier"], row["ll"], M.auc_value(df, "p")))
    return spark.createDataFrame(out, "method string, n bigint, brier double, log_loss double, auc double")
