"""Threshold-based classification metrics per group. Rows are ignored unless they have a 0/1 label and a finite score."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, posexplode

from twofold.functions.classification import (
    accuracy,
    confusion_counts,
    f1,
    is_evaluable,
    precision,
    recall,
    share,
)
from twofold.functions.columns import array_literal, column
from twofold.functions.logistic import (
    ALERT_THRESHOLD,
    DECISION_THRESHOLD,
    apply_threshold,
)
from twofold.operators.ordering import bucketize


def classification_report(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
    alert_threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, ``accuracy``, ``precision``, ``recall`` and ``f1``. Supports streaming DataFrames.

    A score strictly above ``threshold`` predicts 1. ``alerts`` counts the scores at or above ``alert_threshold``, and
    ``alert_precision`` is the fraction of those with a positive label.
    """
    prediction = apply_threshold(score, threshold)
    alert = apply_threshold(score, alert_threshold, inclusive=True)
    return (
        df.where(is_evaluable(label, score))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            *confusion_counts(label, prediction),
            accuracy(label, prediction).alias("accuracy"),
            precision(label, prediction).alias("precision"),
            recall(label, prediction).alias("recall"),
            f1(label, prediction).alias("f1"),
            count_if(alert == 1).alias("alerts"),
            precision(label, alert).alias("alert_precision"),
        )
    )


def sweep_thresholds(
    df: DataFrame,
    label: str,
    score: str,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``flagged``, ``true_positives``, ``precision`` and ``recall`` at each inclusive threshold (``cut``).

    Rows are pre-aggregated by the highest threshold they reach, so only those counts are exploded per threshold.
    """
    thresholds = sorted(set(thresholds))
    bucket_counts_df = (
        bucketize(df.where(is_evaluable(label, score)), score, thresholds, "n_reached")
        .groupBy(*by, "n_reached")
        .agg(
            count("*").alias("n_rows"), count_if(column(label) == 1).alias("positives")
        )
    )
    is_flagged = (col("cut_no") < col("n_reached")).cast("int")
    flagged = F.sum(is_flagged * col("n_rows"))
    true_positives = F.sum(is_flagged * col("positives"))
    return (
        bucket_counts_df.select(
            "*", posexplode(array_literal(thresholds, "double")).alias("cut_no", "cut")
        )
        .groupBy(*by, "cut")
        .agg(
            flagged.alias("flagged"),
            true_positives.alias("true_positives"),
            share(true_positives, flagged).alias("precision"),
            share(true_positives, F.sum("positives")).alias("recall"),
        )
    )
