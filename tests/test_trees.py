"""A deep tree, read at a lower depth, scores like a tree grown to that depth."""

from __future__ import annotations

import random

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler

from modelyard.operators import models as M


def test_shallow_trees_are_tops_of_the_deep_one(spark, scratch):
    rng = random.Random(4)
    points = [(rng.random(), rng.random()) for _ in range(600)]
    rows = [(x, y, float(rng.random() < (0.8 if x > 0.6 and y < 0.5 else 0.3 * x))) for x, y in points]
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        spark.createDataFrame(rows, "x double, y double, label double")).cache()
    deep = DecisionTreeClassifier(labelCol="label", maxDepth=5, seed=0, leafCol="leaf").fit(data)
    deep.write().save(f"{scratch}/tree")
    scores = M.leaf_scores(f"{scratch}/tree", spark, [1, 3, 5])
    leaves = [int(r.leaf) for r in deep.transform(data).select("leaf").collect()]
    for depth, held in scores.items():
        own = DecisionTreeClassifier(labelCol="label", maxDepth=depth, seed=0).fit(data)
        assert [held[leaf] for leaf in leaves] == [r.probability[1] for r in own.transform(data).select("probability").collect()]
