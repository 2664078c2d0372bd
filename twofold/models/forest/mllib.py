"""Train the forest with MLlib's ``RandomForestClassifier`` and convert its trees for scoring and persistence."""

import math

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, greatest, lit, size

from twofold.functions.classification import share
from twofold.models.forest.training import ForestSettings
from twofold.models.forest.trees import Trees
from twofold.sources.workspace import new_workspace_path


def fit_mllib_forest(
    train_df: DataFrame, settings: ForestSettings
) -> RandomForestClassificationModel:
    """Fit an MLlib random forest. The feature subset size is set explicitly because MLlib's ``sqrt`` rounds up."""
    size_row = train_df.select(size("features")).first()
    if size_row is None:
        raise ValueError("there are no rows to train on")
    classifier = RandomForestClassifier(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        featureSubsetStrategy=str(math.isqrt(size_row[0])),
        seed=settings.seed,
    )
    return classifier.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )


def extract_trees(spark: SparkSession, model: RandomForestClassificationModel) -> Trees:
    """Convert a model to ``Trees`` by saving it and reading back its nodes, which Python cannot otherwise access."""
    model_dir = new_workspace_path(spark, "mllib-forest")
    model.save(model_dir)
    class_counts = col("impurityStats")
    split = col("split")
    nodes = (
        spark.read.parquet(f"{model_dir}/data")
        .select("treeID", "nodeData.*")
        .select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            greatest(split.featureIndex, lit(0)).alias("feature"),
            coalesce(get(split.leftCategoriesOrThreshold, 0), lit(math.inf)).alias(
                "threshold"
            ),
            share(class_counts[1], class_counts[0] + class_counts[1]).alias("share"),
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    tree, node_id, left, right, feature, threshold, positive_rates = (
        column.to_numpy() for column in nodes.columns
    )

    root_rows = np.flatnonzero(node_id == 0)
    trees = Trees.roots(len(root_rows), positive_rates[root_rows])
    level_rows = root_rows
    while (is_internal := left[level_rows] >= 0).any():
        parents = level_rows[is_internal]
        leaves = len(trees.tree) - len(level_rows) + np.flatnonzero(is_internal)
        level_rows = (
            np.column_stack([left[parents], right[parents]])
            + root_rows[tree[parents], None]
        ).ravel()
        trees = trees.split(
            leaves, feature[parents], threshold[parents], positive_rates[level_rows]
        )
    return trees
