"""Evaluate logged rain forecasts against the observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from twofold.operators.curves import no_skill_baseline, pr_curve, roc_auc
from twofold.operators.joins import join_groups
from twofold.operators.metrics import classification_report, sweep_thresholds
from twofold.operators.sketched_curves import approx_roc_auc, approx_roc_curve
from twofold.sources.catalog import load_table

_MODEL_KEYS = ["model_name"]
_MODEL_SPLIT_KEYS = ["model_name", "split"]
_THRESHOLD_PERCENTS = range(0, 101, 5)


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per model and split."""
    report = classification_report(
        load_table(spark, data_dir, "rain_scores"), "label", "score", _MODEL_SPLIT_KEYS
    )
    return report.select(
        *_MODEL_SPLIT_KEYS,
        "tp",
        "fp",
        "fn",
        "tn",
        "accuracy",
        "precision",
        "recall",
        "f1"
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at thresholds in 5% steps, to help choose an alert threshold."""
    thresholds = [percent / 100 for percent in _THRESHOLD_PERCENTS]
    sweep = sweep_thresholds(
        load_table(spark, data_dir, "rain_scores"),
        "label",
        "score",
        thresholds,
        _MODEL_SPLIT_KEYS,
    )
    return sweep.withColumn(
        "cut", F.round(col("cut") * 100).cast("int")
    ).withColumnRenamed("cut", "cut_percent")


def score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and split, along with a constant-score baseline."""
    return roc_auc(
        load_table(spark, data_dir, "rain_scores"), "label", "score", _MODEL_SPLIT_KEYS
    )


def score_roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the ROC AUC per model and split to within 0.002, without ranking all logged scores."""
    return approx_roc_auc(
        load_table(spark, data_dir, "rain_scores"), "label", "score", _MODEL_SPLIT_KEYS
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve and the no-skill baseline on the test split, dropping redundant points."""
    return no_skill_baseline(
        _load_split_scores(spark, data_dir, "test"), "label", "score", _MODEL_KEYS
    )


def score_roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve on the test split with 101 points, few enough to plot."""
    return approx_roc_curve(
        _load_split_scores(spark, data_dir, "test"), "label", "score", _MODEL_KEYS
    )


def score_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact precision-recall curve over all thresholds on the train split."""
    return pr_curve(
        _load_split_scores(spark, data_dir, "train"), "label", "score", _MODEL_KEYS
    )


def score_metrics_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy, F1 and exact AUC per model and location, to find where a model underperforms."""
    test = _load_split_scores(spark, data_dir, "test")
    group_cols = ["model_name", "location"]
    metrics = join_groups(
        classification_report(test, "label", "score", group_cols),
        roc_auc(test, "label", "score", group_cols),
        group_cols,
    )
    return metrics.select(*group_cols, "n_rows", "positives", "accuracy", "f1", "auc")


def _load_split_scores(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return load_table(spark, data_dir, "rain_scores").where(col("split") == split)
