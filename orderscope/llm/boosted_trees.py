"""Boosted trees fitted on the cluster and applied inside tasks."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderscope.llm.storage import stored
from orderscope.session import scratch_path


class Tree(NamedTuple):
    """A regression tree by node number; ``feature`` is -1 at a leaf."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        at, rows = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
        while (self.feature[at] >= 0).any():
            feature = self.feature[at]
            child = np.where(x[rows, feature] <= self.threshold[at], self.left[at], self.right[at])
            at = np.where(feature >= 0, child, at)
        return self.value[at]


class BoostedTrees(NamedTuple):
    """A fitted classifier, small enough to travel with a task."""

    trees: list[Tree]
    weights: list[float]

    def probability(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        margin = sum(weight * tree.predict(x) for tree, weight in zip(self.trees, self.weights, strict=True))
        return 1 / (1 + np.exp(-2 * margin))


def fitted_trees(examples: DataFrame, trees: int = 20, depth: int = 3) -> BoostedTrees:
    """Fit trees to ``examples(features array<double>, label double)``, which must hold both labels.

    A column ``weight`` may tell how many examples a row stands for.
    """
    spark = examples.sparkSession
    weight = [name for name in examples.columns if name == "weight"]
    # Passing None explicitly would make the fit fail.
    weighted = {"weightCol": name for name in weight}
    vectors = stored(examples.select("features", "label", *weight), "tree-examples")
    vectors = vectors.select(array_to_vector("features").alias("features"), "label", *weight)
    path = scratch_path(spark, "boosted-trees")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=1, **weighted).fit(vectors)
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").orderBy("treeID", "id")
    nodes = nodes.select(
        "treeID", "prediction", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
    ).toPandas()
    found = [
        Tree(*[one[name].to_numpy() for name in ("feature", "threshold", "leftChild", "rightChild", "prediction")])
        for _, one in nodes.groupby("treeID", sort=True)
    ]
    return BoostedTrees(found, list(model.treeWeights))
