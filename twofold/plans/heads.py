"""Score and train a linear head on hidden states exported by an external encoder."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from twofold.cluster import cached, create_local_dataframe
from twofold.functions.classification import bce_loss, is_labelled
from twofold.functions.columns import prevent_inlining
from twofold.functions.logistic import logit_to_class
from twofold.functions.vectors import cls_pool
from twofold.models.checkpoints import CheckpointStore
from twofold.models.head import (
    HeadSettings,
    TrainedHead,
    fit_converged_head,
    compute_learning_curve,
    load_head,
    compute_loss_gradient,
    save_head,
    train_head,
    with_logits,
)
from twofold.operators.validation import best_so_far
from twofold.plans.sentences import BASE_CHECKPOINT
from twofold.sources.catalog import load_table
from twofold.sources.workspace import new_workspace_path

STATE_WIDTH = 16
FULL_BATCH_SETTINGS = HeadSettings(epochs=20, step_size=0.1, steps_per_epoch=1)
EPOCHS_BEFORE_INTERRUPT = 8

_CHECKPOINT_INTERVAL = 4


def states_pool_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce per-token hidden states to one validated vector per example using first-token (CLS) pooling."""
    return load_table(spark, data_dir, "encoder_states").select(
        "example_id",
        "split",
        "label",
        coalesce(array_size("hidden"), lit(0)).alias("n_positions"),
        prevent_inlining(cls_pool("hidden", STATE_WIDTH)).alias("vector"),
    )


def head_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the base head's logit and predicted class for each example."""
    scored = with_logits(
        states_pool_first(spark, data_dir), _load_base_head(spark, data_dir)
    )
    return scored.select(
        "example_id", "logit", logit_to_class("logit").alias("prediction")
    )


def head_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full-batch gradient of the mean training loss at the base head's parameters."""
    return compute_loss_gradient(
        _load_train_vectors(spark, data_dir), _load_base_head(spark, data_dir)
    )


def head_train_full_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the head with one full-batch step per epoch, and return the learning curve."""
    initial_head = _load_base_head(spark, data_dir)
    path = new_workspace_path(spark, "head")
    with cached(_load_labelled_vectors(spark, data_dir)) as vectors:
        history = train_head(
            vectors.where("split = 'train'"),
            "example_id",
            initial_head,
            FULL_BATCH_SETTINGS,
            path,
            _CHECKPOINT_INTERVAL,
        )
        curve = compute_learning_curve(vectors, [trained.head for trained in history])
    return best_so_far(curve, "val_accuracy").drop("best", "is_best")


def head_training_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery by stopping full-batch training early and resuming from the checkpoint alone."""
    initial_head = _load_base_head(spark, data_dir)
    path = new_workspace_path(spark, "head")
    with cached(_load_train_vectors(spark, data_dir)) as train:
        train_head(
            train,
            "example_id",
            initial_head,
            replace(FULL_BATCH_SETTINGS, epochs=EPOCHS_BEFORE_INTERRUPT),
            path,
            _CHECKPOINT_INTERVAL,
        )
        checkpoint_head = load_head(spark, path).head
        train_head(
            train,
            "example_id",
            initial_head,
            FULL_BATCH_SETTINGS,
            path,
            _CHECKPOINT_INTERVAL,
        )
    rows = [
        {
            "parameter_no": index,
            "value_at_stop": checkpoint_value,
            "final_value": final_value,
        }
        for index, (checkpoint_value, final_value) in enumerate(
            zip(checkpoint_head, load_head(spark, path).head)
        )
    ]
    return create_local_dataframe(
        spark, rows, "parameter_no int, value_at_stop double, final_value double"
    )


def head_fit_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the head that minimises the training loss. Use this when only the final parameters are needed."""
    with cached(_load_train_vectors(spark, data_dir)) as train:
        head = fit_converged_head(train, STATE_WIDTH)
        train_loss, n_rows = (
            with_logits(train, head).agg(bce_loss("label", "logit"), count("*")).first()
        )
    save_head(spark, TrainedHead.start(head), new_workspace_path(spark, "head"))
    rows = [
        {
            "parameter_no": index,
            "value": value,
            "train_loss": train_loss,
            "n_rows": n_rows,
        }
        for index, value in enumerate(head)
    ]
    return create_local_dataframe(
        spark, rows, "parameter_no int, value double, train_loss double, n_rows bigint"
    )


def _load_base_head(spark: SparkSession, data_dir: str) -> np.ndarray:
    return CheckpointStore(spark, data_dir).head(BASE_CHECKPOINT)


def _load_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return states_pool_first(spark, data_dir).where(
        is_labelled() & col("vector").isNotNull()
    )


def _load_train_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _load_labelled_vectors(spark, data_dir)
        .where(col("split") == "train")
        .select("example_id", "label", "vector")
    )
