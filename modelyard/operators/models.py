"""Model workflows on MLlib: feature preparation with train-only fills, fitting,
scoring, importances from the fitted trees, and AUC of scored rows.

Learners are MLlib estimators (distributed fits); the loops around them (folds,
seeds, parameter settings) run on the Spark driver and each fit is a cluster job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.curves import auc_ks, class_counts
from modelyard.operators.encode import apply_fills, fit_fills


class PreparedData:
    """Rows with filled numeric features and indexed categoricals, ready to assemble."""

    def __init__(self, rows: DataFrame, numeric: list[str], categorical: list[str], fills: dict):
        self.rows, self.numeric, self.categorical, self.fills = rows, numeric, categorical, fills

    @property
    def feature_names(self) -> list[str]:
        return list(self.numeric) + list(self.categorical)


def prepare(rows: DataFrame, train_flag: str, numeric: Sequence[str], categorical: Sequence[str] = (),
            fill: str | float = "median", keep: Sequence[str] = ()) -> PreparedData:
    """Fill numeric nulls from training rows only; categoricals stay text for the indexer."""
    numeric, categorical = list(numeric), list(categorical)
    train = rows.filter(F.col(train_flag))
    if isinstance(fill, str):
        fills = fit_fills(train, numeric, fill)
    else:
        fills = {f: float(fill) for f in numeric}
    fills = {k: (v if v is not None else 0.0) for k, v in fills.items()}
    filled = apply_fills(rows, fills, keep=[*keep, train_flag, *[c for c in categorical]])
    return PreparedData(filled, numeric, categorical, fills)


def feature_stages(numeric: Sequence[str], categorical: Sequence[str]) -> list:
    """Index categoricals (unseen and null kept as their own index) and assemble a vector."""
    stages = []
    idx_cols = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        idx_cols.append(f"{c}__idx")
    stages.append(VectorAssembler(inputCols=[*numeric, *idx_cols], outputCol="features", handleInvalid="keep"))
    return stages


def gbt(seed: int = 0, max_iter: int = 20, max_depth: int = 4, step: float = 0.1, subsample: float = 0.8,
        weight_col: str | None = None, max_bins: int = 64) -> GBTClassifier:
    kw = dict(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth, stepSize=step,
              subsamplingRate=subsample, seed=seed, maxBins=max_bins)
    if weight_col:
        kw["weightCol"] = weight_col
    return GBTClassifier(**kw)


def fit_pipeline(data: DataFrame, numeric: Sequence[str], categorical: Sequence[str], estimator) -> PipelineModel:
    return Pipeline(stages=[*feature_stages(numeric, categorical), estimator]).fit(data)


def positive_probability(scored: DataFrame) -> DataFrame:
    return scored.withColumn("score", vector_to_array(F.col("probability"))[1])


def holdout_auc(scored: DataFrame, score: str = "score", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    return auc_ks(class_counts(scored, score, label, by=by), by=by)


def auc_value(scored: DataFrame, score: str = "score", label: str = "label") -> float | None:
    return holdout_auc(scored, score, label).collect()[0]["auc"]


def tree_node_table(model_path: str, spark) -> DataFrame:
    """Internal nodes of a saved tree-ensemble model: ``tree, feature_index, gain``."""
    nodes = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    return nodes.select(F.col("treeID").alias("tree"), F.col("nodeData.split.featureIndex").alias("feature_index"),
                        F.col("nodeData.gain").alias("gain")).filter(F.col("feature_index") >= 0)


def leaf_scores(model_path: str, spark, depths: Sequence[int]) -> dict[int, list[float]]:
    """Per depth: the positive probability of each leaf of a saved classification tree, had it been grown to that depth only.

    Trees grow level by level, so a shallower tree is the top of a deeper one.  As in a fitted tree, two
    leaves with one parent and the same prediction are joined.
    """
    saved = spark.read.parquet(f"{model_path.rstrip('/')}/data")
    nodes = {r["id"]: r for r in saved.select("id", "prediction", "impurityStats", "leftChild", "rightChild").collect()}

    def top(at: int, depth: int) -> tuple[list[float], float | None]:
        """Scores of the leaves under a node, and its prediction if it is a leaf itself at this depth."""
        node = nodes[at]
        own = node["impurityStats"][1] / sum(node["impurityStats"])
        if node["leftChild"] < 0:
            return [own], node["prediction"]
        (left, a), (right, b) = (top(node[side], depth - 1) for side in ("leftChild", "rightChild"))
        if depth <= 0 or a is not None and a == b:
            return [own] * len(left + right), node["prediction"]
        return left + right, None

    return {depth: top(0, depth)[0] for depth in depths}


def importance_table(spark, model_path: str, feature_names: Sequence[str], threshold_useless: int = 3) -> DataFrame:
    """Per input feature: split count, gain share x100, useless (no split) and almost useless flags."""
    nodes = tree_node_table(model_path, spark)
    per = nodes.groupBy("feature_index").agg(F.count(F.lit(1)).alias("splits"), F.sum("gain").alias("_gain"))
    names = spark.createDataFrame([(i, n) for i, n in enumerate(feature_names)], "feature_index int, feature string")
    out = names.join(per, "feature_index", "left")
    total = out.agg(F.sum("_gain")).collect()[0][0] or 0.0
    splits = F.coalesce(F.col("splits"), F.lit(0)).cast("long")
    gain_pct = (F.coalesce(F.col("_gain"), F.lit(0.0)) * 100.0 / F.lit(total)) if total > 0 else F.lit(0.0)
    return out.select("feature", splits.alias("splits"), gain_pct.alias("gain_pct"),
                      (splits == 0).alias("useless"), (splits < threshold_useless).alias("almost_useless")
                      ).orderBy(F.col("gain_pct").desc(), F.col("feature").asc())
