"""Evaluate the logits that training runs logged after each epoch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twofold.functions.classification import is_evaluable
from twofold.functions.logistic import cross_entropy, logit_to_class
from twofold.functions.missing import finite
from twofold.operators.cleaning import lookup_rows
from twofold.operators.joins import lookup_join
from twofold.operators.validation import (
    batched_evaluation,
    best_so_far,
    logit_metrics,
    with_predictions,
)
from twofold.sources.catalog import load_table

_RUN_EPOCH_KEYS = ["run_id", "epoch"]


def logit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability, predicted class and loss for each logged logit."""
    loss = cross_entropy("label", finite("logit")).alias("loss")
    predictions = with_predictions(_load_distinct_logits(spark, data_dir))
    return predictions.select(
        *_RUN_EPOCH_KEYS, "sentence_id", "probability", "prediction", loss
    )


def logit_accuracy_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and mean cross-entropy per run and epoch, weighting all examples equally."""
    return logit_metrics(
        _load_distinct_logits(spark, data_dir), "label", "logit", _RUN_EPOCH_KEYS
    )


def logit_batched_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the metrics a training loop reports: the mean of batch accuracies and the sum of batch losses."""
    metrics = _compute_batched_metrics(spark, data_dir)
    return metrics.select(
        *_RUN_EPOCH_KEYS, "n_rows", "n_batches", "batch_accuracy", "batch_loss_sum"
    )


def epoch_best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running best accuracy per run, flagging each improving epoch and the best epoch overall."""
    history = _compute_batched_metrics(spark, data_dir).withColumnRenamed(
        "batch_accuracy", "accuracy"
    )
    running_best = best_so_far(
        history, "accuracy", by=["run_id"], compare="accuracy_key"
    )
    return running_best.select(
        *_RUN_EPOCH_KEYS,
        "accuracy",
        col("best").alias("best_accuracy"),
        "improved",
        "is_best"
    )


def sentence_lookup_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentences that at least one run misclassified in its last epoch."""
    logits = load_table(spark, data_dir, "validation_logits")
    last_epochs = logits.groupBy("run_id").agg(F.max("epoch").alias("epoch"))
    misclassified = logits.where(
        is_evaluable("label", "logit") & (logit_to_class("logit") != col("label"))
    )
    last_epoch_errors = lookup_join(
        misclassified, last_epochs, _RUN_EPOCH_KEYS, "sentence_id", "left_semi"
    )
    return lookup_rows(
        load_table(spark, data_dir, "review_sentences"),
        "sentence_id",
        last_epoch_errors,
    )


def _load_distinct_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the validation logits. Rows logged more than once are exact duplicates."""
    return load_table(spark, data_dir, "validation_logits").distinct()


def _compute_batched_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return batched_evaluation(
        _load_distinct_logits(spark, data_dir),
        "label",
        "logit",
        "sentence_id",
        _RUN_EPOCH_KEYS,
    )
