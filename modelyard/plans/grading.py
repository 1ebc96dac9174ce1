"""Grading evaluation and image-table jobs: blend grading-model scores per image,
cut them into grades 0-4, and measure errors, agreement and ensembles; decode the
image files and prepare the training manifest.

Scores are averaged per image over folds and test-time variants (and over models
for the blend); labels are the diagnoses of ``retina_images``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.functions.grading import (OUT_OF_BAND_FACTOR, class_weight,
                                         quadratic_kappa, sample_weight, score_to_class)
from modelyard.functions.keyed_random import uniform
from modelyard.operators.curves import auc_ks, class_counts
from modelyard.operators.ordering import with_positions
from modelyard.session import materialize, scratch_path
from modelyard.sinks import write_parquet
from modelyard.sources.images import decode_images
from modelyard.tables import read_table

# Extra copies per grade 0..4 when oversampling training images.
OVERSAMPLE_PRESETS = {"more": (1, 2, 1, 3, 3), "less": (0, 1, 0, 1, 1)}
# One more copy for images at least this wide (width / height).
OVERSAMPLE_WIDE_RATIO = 1.3


def _scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Grade scores, one row per (image, model, fold, variant)."""
    return read_table(spark, sf_dir, "grade_scores").dropDuplicates(["image_id", "model", "fold", "tta"])


def _labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (read_table(spark, sf_dir, "retina_images").filter(F.col("diagnosis").isNotNull())
            .select("image_id", "diagnosis"))


def image_blend(scores: DataFrame) -> DataFrame:
    """Per image: mean over all its score rows."""
    return scores.groupBy("image_id").agg(F.avg("score").alias("score"))


def model_image_scores(scores: DataFrame) -> DataFrame:
    """Per model and image: mean over folds and test-time variants."""
    return scores.groupBy("model", "image_id").agg(F.avg("score").alias("score"))


def score_to_class_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    gs = read_table(spark, sf_dir, "grade_scores")
    return gs.select("image_id", "model", "fold", "tta", "score", score_to_class(F.col("score")).alias("class"))


def weighted_mse(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = _scores(spark, sf_dir).join(_labels(spark, sf_dir), "image_id")
    sq = (F.col("score") - F.col("diagnosis")) ** 2
    out_of_band = score_to_class(F.col("score")) != F.col("diagnosis")
    err = F.when(out_of_band, sq * OUT_OF_BAND_FACTOR).otherwise(sq)
    w = class_weight(F.col("diagnosis"))
    e = rows.select("model", err.alias("err"), w.alias("w"))
    return e.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("err").alias("mean_err"), F.sum("err").alias("sum_err"),
        (F.sum(F.col("w") * F.col("err")) / F.sum("w")).alias("weighted_mean")).orderBy("model")


def _graded_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    per = image_blend(_scores(spark, sf_dir)).join(_labels(spark, sf_dir), "image_id")
    return per.withColumn("class", score_to_class(F.col("score")))


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _graded_images(spark, sf_dir)
    acc = g.agg(F.avg((F.col("class") == F.col("diagnosis")).cast("double")).alias("accuracy"))
    cm = g.groupBy("diagnosis", F.col("class").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    return (cm.withColumn("_g", F.lit(0)).join(F.broadcast(acc.withColumn("_g", F.lit(0))), "_g").drop("_g")
            .orderBy("diagnosis", "predicted"))


def quadratic_kappa_by_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    per = model_image_scores(_scores(spark, sf_dir)).join(_labels(spark, sf_dir), "image_id")
    per = per.withColumn("p", score_to_class(F.col("score")))
    return per.groupBy("model").agg(F.count(F.lit(1)).alias("n"),
                                    quadratic_kappa(F.col("diagnosis"), F.col("p")).alias("kappa")).orderBy("model")


def ordinal_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    g = _graded_images(spark, sf_dir)
    diff = (F.col("diagnosis") - F.col("class")).cast("int")
    return g.select(
        "image_id", "diagnosis", "score", "class", diff.alias("diff"), F.abs(diff).cast("int").alias("abs_diff"),
        F.abs(F.col("diagnosis") - F.col("score")).alias("abs_score_err"),
        F.concat_ws("_", F.col("diagnosis").cast("string"), F.col("class").cast("string")).alias("pair"),
        F.when(diff == 0, "correct").when(diff < 0, "optimistic").otherwise("pessimistic").alias("verdict"))


def model_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    per = model_image_scores(_scores(spark, sf_dir))
    return per.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_models"), F.avg("score").alias("mean"),
        F.stddev_pop("score").alias("std_pop"), (F.max("score") - F.min("score")).alias("range"))


def top_examples(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    """Worst errors, most confident correct grades and widest disagreement (top-n each)."""
    scores = _scores(spark, sf_dir)
    g = _graded_images(spark, sf_dir).withColumn("err", F.abs(F.col("score") - F.col("diagnosis")))
    spread = model_image_scores(scores).groupBy("image_id").agg((F.max("score") - F.min("score")).alias("spread"))
    g = materialize(g.join(spread, "image_id", "left"))
    cols = ["image_id", "diagnosis", "score", "err", "spread"]
    parts = []
    specs = [("error", g, [F.col("err").desc(), F.col("image_id").asc()]),
             ("correct", g.filter(F.col("class") == F.col("diagnosis")), [F.col("err").asc(), F.col("image_id").asc()]),
             ("disagreement", g, [F.col("spread").desc_nulls_last(), F.col("image_id").asc()])]
    for mode, src, order in specs:
        top = src.orderBy(*order).limit(n).select(*cols)
        w = Window.orderBy(*order)  # at most n rows
        parts.append(top.select(F.lit(mode).alias("mode"), F.row_number().over(w).alias("rank"), *cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_mse_report(spark: SparkSession, sf_dir: str, n_repeat: int = 100, share: float = 0.9,
                     seed: int = 42) -> DataFrame:
    """MSE per true grade and overall, with the spread of the overall MSE over resamples."""
    g = materialize(_graded_images(spark, sf_dir).withColumn("sq", (F.col("score") - F.col("diagnosis")) ** 2))
    n = g.count()
    k = int(round(share * n))
    per = g.rollup("diagnosis").agg(F.count(F.lit(1)).alias("n"), F.avg("sq").alias("mse"))
    reps = g.select("image_id", "sq", F.explode(F.sequence(F.lit(0), F.lit(n_repeat - 1))).alias("replicate"))
    reps = reps.withColumn("_u", uniform(seed, F.col("replicate"), F.col("image_id")))
    ranked = with_positions(reps, [F.col("_u"), F.col("image_id")], by=["replicate"])
    boot = ranked.filter(F.col("position") < k).groupBy("replicate").agg(F.avg("sq").alias("mse"))
    stats = boot.agg(F.avg("mse").alias("boot_mean"), F.stddev_samp("mse").alias("boot_std"))
    out = per.withColumn("_g", F.lit(0)).join(F.broadcast(stats.withColumn("_g", F.lit(0))), "_g").drop("_g")
    return out.select(F.col("diagnosis").cast("int").alias("diagnosis"), "n", "mse", "boot_mean", "boot_std"
                      ).orderBy(F.col("diagnosis").asc_nulls_last())


def ensemble_subsets(spark: SparkSession, sf_dir: str, best: int = 15) -> DataFrame:
    """MSE of the mean of every non-empty model subset, from one residual Gram matrix.

    With residuals r_i = m_i - y per image, the subset mean's MSE is
    sum_{i,j in S} G[i,j] / |S|^2 where G[i,j] = mean over images of r_i r_j, so the
    data is scanned once and the 2^m - 1 subsets are rows of ``spark.range``.
    """
    per = model_image_scores(_scores(spark, sf_dir)).join(_labels(spark, sf_dir), "image_id")
    models = sorted(r["model"] for r in per.select("model").distinct().collect())
    m = len(models)
    wide = per.groupBy("image_id").agg(
        *[F.avg(F.when(F.col("model") == mdl, F.col("score") - F.col("diagnosis"))).alias(f"r{i}")
          for i, mdl in enumerate(models)])
    complete = wide.dropna()
    gram = complete.agg(*[F.avg(F.col(f"r{i}") * F.col(f"r{j}")).alias(f"g{i}_{j}")
                          for i in range(m) for j in range(i, m)]).collect()[0]
    subsets = spark.range(1, 2 ** m).withColumnRenamed("id", "mask")
    bit = {i: ((F.col("mask").bitwiseAND(F.lit(1 << i))) > 0).cast("double") for i in range(m)}
    total = F.lit(0.0)
    for i, j in itertools.product(range(m), range(m)):
        a, b = min(i, j), max(i, j)
        g = gram[f"g{a}_{b}"]
        total = total + bit[i] * bit[j] * F.lit(float(g) if g is not None else None)
    size = sum((bit[i] for i in range(m)), F.lit(0.0))
    members = F.array_compact(F.array(*[F.when(bit[i] > 0, F.lit(mdl)) for i, mdl in enumerate(models)]))
    rows = subsets.select(members.alias("members"), size.cast("int").alias("size"),
                          (total / (size * size)).alias("mse"),
                          *[bit[i].cast("int").alias(f"_in{i}") for i in range(m)])
    w = Window.orderBy(F.col("mse").asc(), F.col("size").asc(), F.concat_ws(",", "members").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).withColumn("in_best", F.col("rank") <= best)
    return ranked, models


def ensemble_subset_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    ranked, _ = ensemble_subsets(spark, sf_dir)
    return ranked.select("members", "size", "mse", F.col("rank").cast("int").alias("rank"), "in_best").orderBy("rank")


def ensemble_contribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares of subset MSE on x_i = -1 for members; rank models by coefficient."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    ranked, models = ensemble_subsets(spark, sf_dir)
    m = len(models)
    n_subsets = 2 ** m - 1
    names = spark.createDataFrame([(mdl, i) for i, mdl in enumerate(models)], "model string, _i int")
    if n_subsets < m + 1:
        coefs = [None] * m
    else:
        design = ranked.select("mse", *[(-F.col(f"_in{i}")).cast("double").alias(f"x{i}") for i in range(m)])
        vec = VectorAssembler(inputCols=[f"x{i}" for i in range(m)], outputCol="features").transform(design)
        fit = LinearRegression(featuresCol="features", labelCol="mse", solver="normal", regParam=0.0,
                               standardization=False, fitIntercept=True).fit(vec)
        coefs = [float(c) for c in fit.coefficients]
    table = spark.createDataFrame([(models[i], coefs[i]) for i in range(m)], "model string, coefficient double")
    w = Window.orderBy(F.col("coefficient").desc_nulls_last(), F.col("model").asc())
    out = table.join(names, "model").withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select("model", "coefficient", "rank").orderBy("rank")


def grade_report(per: DataFrame, by: str = "model") -> DataFrame:
    """Per model: images, MSE, quadratic kappa, accuracy and error directions."""
    return per.groupBy(by).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.avg((F.col("score") - F.col("diagnosis")) ** 2).alias("mse"),
        quadratic_kappa(F.col("diagnosis"), F.col("class")).alias("kappa"),
        F.avg((F.col("class") == F.col("diagnosis")).cast("double")).alias("accuracy"),
        F.count_if(F.col("class") == F.col("diagnosis")).alias("n_correct"),
        F.count_if(F.col("class") > F.col("diagnosis")).alias("n_optimistic"),
        F.count_if(F.col("class") < F.col("diagnosis")).alias("n_pessimistic"))


def grade_model_evaluation(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Blend per model and over all models, write the per-image grades, report per model."""
    scores = _scores(spark, sf_dir)
    labels = _labels(spark, sf_dir)
    per_model = model_image_scores(scores)
    blend = image_blend(scores).withColumn("model", F.lit("blend")).select("model", "image_id", "score")
    graded = (per_model.unionByName(blend).join(labels, "image_id")
              .withColumn("class", score_to_class(F.col("score"))))
    graded = materialize(graded)
    write_parquet(graded, out_dir or scratch_path(spark, "blended_grades"))
    return grade_report(graded).orderBy("model")


def multiclass_metrics(spark: SparkSession, sf_dir: str, grades: int = 5) -> DataFrame:
    """One-versus-rest AUC of (class share > 0.5) per grade; Pearson of arg-max grade and label."""
    scores = _scores(spark, sf_dir).withColumn("class", score_to_class(F.col("score")))
    shares = scores.groupBy("image_id").agg(
        *[F.avg((F.col("class") == g).cast("double")).alias(f"s{g}") for g in range(grades)])
    per = shares.join(_labels(spark, sf_dir), "image_id")
    probs = F.array(*[F.col(f"s{g}") for g in range(grades)])
    per = per.withColumn("argmax", (F.array_position(probs, F.array_max(probs)) - 1).cast("int"))
    per = materialize(per)
    r = per.agg(F.corr(F.col("argmax").cast("double"), F.col("diagnosis").cast("double")).alias("r"))
    long = per.select("diagnosis", F.posexplode(probs).alias("grade", "share"))
    long = long.select(F.col("grade").cast("int").alias("grade"), (F.col("share") > 0.5).cast("int").alias("ind"),
                       (F.col("diagnosis") == F.col("grade")).cast("int").alias("is_g"))
    aucs = auc_ks(class_counts(long, "ind", "is_g", by=["grade"]), by=["grade"])
    out = aucs.withColumn("_g", F.lit(0)).join(F.broadcast(r.withColumn("_g", F.lit(0))), "_g").drop("_g")
    return out.select("grade", F.col("n_pos").alias("n_pos"), "auc", "r").orderBy("grade")


# ---------------------------------------------------------------- image tables

def decoded_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    imgs = read_table(spark, sf_dir, "retina_images")
    dec = decode_images(imgs, keep=["image_id", "path", "source", "diagnosis"])
    return dec.withColumn("size_ratio", F.when(F.col("ok"), F.col("width") / F.col("height")))


def image_dataset(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode every image; undecodable files stay as error rows (ok false) and are reported."""
    dec = decoded_images(spark, sf_dir)
    table = dec.select(
        "image_id", "path", "ok", "error", "height", "width", "n_channels", "size_ratio",
        F.col("diagnosis").alias("label"),
        F.when(F.col("ok"), sample_weight(F.col("diagnosis"), F.col("size_ratio"))).alias("weight"))
    table = materialize(table)
    write_parquet(table, out_dir or scratch_path(spark, "image_dataset"))
    return table


def undecodable_images(table: DataFrame) -> DataFrame:
    """The error rows of an image table: which files did not decode and why."""
    return table.filter(~F.col("ok")).select("image_id", "path", "error")


def _training_images(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decoded_images(spark, sf_dir).filter(F.col("ok") & F.col("diagnosis").isNotNull())


def sample_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    t = _training_images(spark, sf_dir)
    return t.select("image_id", "diagnosis", "size_ratio",
                    sample_weight(F.col("diagnosis"), F.col("size_ratio")).alias("weight"))


def image_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    imgs = read_table(spark, sf_dir, "retina_images")
    dec = decode_images(imgs, keep=["image_id", "diagnosis"], histogram=True)
    return dec.filter("ok").select("image_id", "diagnosis", "hist")


def batch_composition(spark: SparkSession, sf_dir: str, batch_size: int = 32, top: int = 5,
                      min_seen: int = 10) -> DataFrame:
    t = materialize(_training_images(spark, sf_dir).withColumn("ratio", F.round(F.col("size_ratio"), 2)))
    total = t.count()
    per_batch = F.lit(float(batch_size)) * F.col("n") / F.lit(float(total))
    grades = t.groupBy("diagnosis").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("grade").alias("kind"), F.col("diagnosis").cast("string").alias("value"), "n", per_batch.alias("per_batch"))
    ratios = (t.groupBy("ratio").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_seen)
              .orderBy(F.col("n").desc(), F.col("ratio").asc()).limit(top)
              .select(F.lit("ratio").alias("kind"), F.col("ratio").cast("string").alias("value"), "n",
                      per_batch.alias("per_batch")))
    return grades.unionByName(ratios)


def oversample_rows(train: DataFrame, preset: str = "more") -> DataFrame:
    """Every training image once (copy 0), plus its extra copies flagged ``oversampled``."""
    extra = OVERSAMPLE_PRESETS[preset]
    n_extra = F.element_at(F.array(*[F.lit(x) for x in extra]), F.col("diagnosis") + 1)
    n_extra = n_extra + F.when(F.col("size_ratio") >= OVERSAMPLE_WIDE_RATIO, 1).otherwise(0)
    out = train.withColumn("copy", F.explode(F.sequence(F.lit(0), n_extra)))
    return out.withColumn("oversampled", (F.col("copy") > 0).cast("int"))


def oversample(spark: SparkSession, sf_dir: str, preset: str = "more") -> DataFrame:
    t = _training_images(spark, sf_dir).select("image_id", "diagnosis", "size_ratio")
    return oversample_rows(t, preset).select("image_id", "diagnosis", "size_ratio",
                                             F.col("copy").cast("int").alias("copy"), "oversampled")


def segment_metrics(spark: SparkSession, sf_dir: str, ratio_cut: float = 1.25) -> DataFrame:
    imgs = _training_images(spark, sf_dir).select("image_id", F.col("size_ratio").alias("ratio"))
    g = _graded_images(spark, sf_dir).join(imgs, "image_id")
    g = g.withColumn("segment", F.when(F.col("ratio") > ratio_cut, "above").otherwise("below"))
    g = materialize(g)
    total = g.count()
    sq = (F.col("score") - F.col("diagnosis")) ** 2
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(sq).alias("mse"),
            quadratic_kappa(F.col("diagnosis"), F.col("class")).alias("kappa")]
    seg = g.groupBy("segment").agg(*aggs)
    allrow = g.agg(*aggs).select(F.lit("all").alias("segment"), "n", "mse", "kappa")
    rows = seg.unionByName(allrow).withColumn("rmse", F.sqrt("mse")).withColumn(
        "share", F.col("n") / F.lit(float(total)) if total else F.lit(None).cast("double"))
    parts = rows.agg(F.max(F.when(F.col("segment") == "all", F.col("mse"))).alias("_m"),
                     F.max(F.when(F.col("segment") == "above", F.col("rmse"))).alias("_ra"),
                     F.max(F.when(F.col("segment") == "below", F.col("kappa"))).alias("_kb"))
    stop = (F.col("_m") + F.col("_ra") + (1 - F.col("_kb") / 5) / 2) / 3
    out = rows.withColumn("_g", F.lit(0)).join(parts.withColumn("_g", F.lit(0)), "_g")
    return out.select("segment", "n", "share", "mse", "rmse", "kappa", stop.alias("stop_score"))


def duplicate_groups(files: DataFrame, content: str = "content") -> DataFrame:
    """Files whose bytes equal another file's: ``digest`` (MD5) and ``group_size``."""
    tagged = files.withColumn("digest", F.md5(F.col(content))).drop(content)
    sizes = tagged.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    return tagged.join(sizes, "digest")


def duplicate_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    imgs = read_table(spark, sf_dir, "retina_images").select("path", "image_id", "content")
    return duplicate_groups(imgs).select("path", "image_id", "digest", "group_size")


def file_name(path_col) -> "F.Column":
    return F.substring_index(path_col, "/", -1)


def leakage_filter_rows(train: DataFrame, validation: DataFrame, pairs: DataFrame) -> DataFrame:
    """Drop training rows whose file name is paired with a validation file name."""
    val_names = validation.select(file_name(F.col("path")).alias("_v")).distinct()
    both = (pairs.select(F.col("file_name").alias("_a"), F.col("duplicate_of").alias("_b"))
            .unionByName(pairs.select(F.col("duplicate_of").alias("_a"), F.col("file_name").alias("_b"))))
    leaky = both.join(val_names, both["_b"] == val_names["_v"], "left_semi").select(F.col("_a").alias("_name")).distinct()
    named = train.withColumn("_name", file_name(F.col("path")))
    return named.join(leaky, "_name", "left_anti").drop("_name")


# Last hex digits of image_id that put a current labelled image in the validation fold.
VALIDATION_DIGITS = ("0", "1", "2", "3")


def leakage_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    imgs = read_table(spark, sf_dir, "retina_images").filter(F.col("diagnosis").isNotNull())
    is_val = (F.col("source") == "current") & F.substring(F.col("image_id"), -1, 1).isin(*VALIDATION_DIGITS)
    val = imgs.filter(is_val)
    train = imgs.filter(~is_val)
    pairs = read_table(spark, sf_dir, "duplicate_pairs")
    return leakage_filter_rows(train, val, pairs).select("image_id", "path", "diagnosis")


def exact_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Exactly round(fraction * rows) rows, chosen by a keyed uniform draw per row."""
    n = df.count()
    k = int(round(fraction * n))
    ranked = with_positions(df.withColumn("_u", uniform(seed, F.col(key))), [F.col("_u"), F.col(key)])
    return ranked.filter(F.col("position") < k).drop("_u", "position")


def append_sources(spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    imgs = read_table(spark, sf_dir, "retina_images")
    cur = imgs.filter((F.col("source") == "current") & F.col("diagnosis").isNotNull()).select(
        "image_id", "path", F.col("diagnosis").alias("label"), F.lit("current").alias("origin"))
    prev = imgs.filter((F.col("source") == "previous") & F.col("diagnosis").isNotNull())
    prev = exact_sample(prev, fraction, seed, "image_id").select(
        "image_id", "path", F.col("diagnosis").alias("label"), F.lit("previous").alias("origin"))
    blend = image_blend(_scores(spark, sf_dir))
    pseudo = (imgs.filter(F.col("diagnosis").isNull()).join(blend, "image_id")
              .select("image_id", "path", score_to_class(F.col("score")).alias("label"),
                      F.lit("pseudo").alias("origin")))
    return cur.unionByName(prev).unionByName(pseudo)


# Reference SQL (DuckDB dialect) stating what the grading queries return; tests compare the two.
SCORE_TO_CLASS_SQL = """
SELECT image_id, model, fold, tta, score,
       CASE WHEN score IS NOT NULL THEN CAST((score >= 0.7) AS INT) + CAST((score >= 1.5) AS INT)
                                        + CAST((score >= 2.5) AS INT) + CAST((score >= 3.25) AS INT) END AS class
FROM grade_scores
"""

MODEL_DISAGREEMENT_SQL = """
WITH s AS (SELECT DISTINCT ON (image_id, model, fold, tta) * FROM grade_scores),
     m AS (SELECT model, image_id, avg(score) AS score FROM s GROUP BY model, image_id)
SELECT image_id, count(*) AS n_models, avg(score) AS mean, stddev_pop(score) AS std_pop,
       max(score) - min(score) AS range
FROM m GROUP BY image_id
"""

CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT DISTINCT ON (image_id, model, fold, tta) * FROM grade_scores),
     b AS (SELECT image_id, avg(score) AS score FROM s GROUP BY image_id),
     g AS (SELECT r.diagnosis,
                  CAST((score >= 0.7) AS INT) + CAST((score >= 1.5) AS INT) + CAST((score >= 2.5) AS INT)
                  + CAST((score >= 3.25) AS INT) AS class
           FROM b JOIN retina_images r USING (image_id) WHERE r.diagnosis IS NOT NULL)
SELECT diagnosis, class AS predicted, count(*) AS n,
       (SELECT avg(CAST(class = diagnosis AS DOUBLE)) FROM g) AS accuracy
FROM g GROUP BY diagnosis, class ORDER BY diagnosis, predicted
"""

QUADRATIC_KAPPA_SQL = """
WITH s AS (SELECT DISTINCT ON (image_id, model, fold, tta) * FROM grade_scores),
     m AS (SELECT model, image_id, avg(score) AS score FROM s GROUP BY model, image_id),
     g AS (SELECT m.model, CAST(r.diagnosis AS DOUBLE) AS y,
                  CAST(CAST((score >= 0.7) AS INT) + CAST((score >= 1.5) AS INT) + CAST((score >= 2.5) AS INT)
                       + CAST((score >= 3.25) AS INT) AS DOUBLE) AS p
           FROM m JOIN retina_images r USING (image_id) WHERE r.diagnosis IS NOT NULL),
     a AS (SELECT model, count(*) AS n, avg((y - p) * (y - p)) AS e, avg(y * y) + avg(p * p) - 2 * avg(y) * avg(p) AS d
           FROM g GROUP BY model)
SELECT model, n, CASE WHEN d <> 0 THEN 1 - e / d END AS kappa FROM a ORDER BY model
"""

WEIGHTED_MSE_SQL = """
WITH s AS (SELECT DISTINCT ON (image_id, model, fold, tta) * FROM grade_scores),
     g AS (SELECT s.model, s.score, r.diagnosis,
                  CAST((score >= 0.7) AS INT) + CAST((score >= 1.5) AS INT) + CAST((score >= 2.5) AS INT)
                  + CAST((score >= 3.25) AS INT) AS class
           FROM s JOIN retina_images r USING (image_id) WHERE r.diagnosis IS NOT NULL),
     e AS (SELECT model, power(score - diagnosis, 2) * CASE WHEN class <> diagnosis THEN 1.3 ELSE 1.0 END AS err,
                  CASE diagnosis WHEN 0 THEN 1.0 WHEN 1 THEN 1.2 WHEN 2 THEN 1.1 WHEN 3 THEN 1.2 WHEN 4 THEN 2.0 END AS w
           FROM g)
SELECT model, count(*) AS n, avg(err) AS mean_err, sum(err) AS sum_err, sum(w * err) / sum(w) AS weighted_mean
FROM e GROUP BY model ORDER BY model
"""
