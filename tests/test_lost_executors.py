"""Test that iterative fits give the same result when cached blocks and shuffle outputs are lost between steps."""

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.results import collect_sorted_tuples
from tests.support.tiny_models import build_attention_model, make_reviews
from twofold.models.forest import Forest, ForestSettings
from twofold.models.head import HeadSettings, TrainedHead, train_epoch
from twofold.operators.sampling import train_test_split


@pytest.fixture
def lose_executors(spark, monkeypatch):
    """Provide a function that enables simulated executor loss before every ``collect`` and ``toArrow``.

    Each loss drops all cached blocks and shuffle outputs. The function returns a list that records the number of
    cached RDDs evicted each time.
    """
    java_context = spark.sparkContext._jsc
    eviction_counts = []

    def with_executor_loss(action):
        def wrapper(df):
            spark_env = java_context.env()
            rdd_ids = list(java_context.getPersistentRDDs())
            for rdd_id in rdd_ids:
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            eviction_counts.append(len(rdd_ids))
            return action(df)

        return wrapper

    def enable_executor_loss():
        for name in ("collect", "toArrow"):
            monkeypatch.setattr(
                DataFrame, name, with_executor_loss(getattr(DataFrame, name))
            )
        return eviction_counts

    return enable_executor_loss


def grow_forest(rows):
    return vars(Forest("id", ForestSettings(num_trees=5, max_depth=3)).fit(rows).trees)


def train_head(rows):
    return train_epoch(
        rows, "id", TrainedHead.start(np.zeros(5)), HeadSettings(steps_per_epoch=3)
    ).head.round(9)


def split_exactly(rows):
    """Split with several seeds, since one seed may find its cutoff in a single pass and never exercise recovery."""
    return [
        collect_sorted_tuples(
            train_test_split(rows, "id", seed=seed).select("id", "split")
        )
        for seed in range(3)
    ]


@pytest.mark.parametrize("fit", [grow_forest, train_head, split_exactly])
def test_lost_blocks_and_shuffle_outputs_are_recomputed(spark, lose_executors, fit):
    model = build_attention_model()
    features_df = model.embed(
        model.encode(make_reviews(spark, 21_000).repartition(3), 8)
    ).withColumn("features", col("vector"))
    expected = fit(features_df)
    eviction_counts = lose_executors()
    np.testing.assert_equal(fit(features_df), expected)
    assert any(eviction_counts)
