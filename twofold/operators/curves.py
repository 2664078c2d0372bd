"""Exact ROC curves, precision-recall curves and ROC AUC, per group.

Rows are aggregated to class counts per distinct score before sorting, and cumulative sums are computed in
score ranges (slices), so neither heavily tied scores nor one very large group causes task skew. Rows are
ignored unless they have a 0/1 label and a finite score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from twofold.functions.classification import is_evaluable
from twofold.functions.columns import column
from twofold.operators.ordering import (
    Slices,
    SortKey,
    with_running_totals,
    build_value_sort_key,
)

# With a constant score every positive-negative pair is tied, and each tie counts as 0.5.
NO_SKILL_AUC = 0.5


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``positives``, ``negatives``, ``auc`` and ``no_skill_auc``; both AUCs are null if a class is missing.

    AUC is the fraction of positive-negative pairs in which the positive row scores higher, with ties counting
    as 0.5. Pairs within a slice are counted locally, and pairs across slices are derived from the slice totals.
    """
    counts_df, sort_key = _count_labels_by_score(df, label, score, by)
    slices = Slices(counts_df, sort_key, by)
    pos = col("pos")
    neg = col("neg").cast("double")
    within_slice_df = slices.rows.withColumn(
        "wins", neg * (slices.sum_so_far("pos") - pos / 2)
    )
    slice_totals_df = slices.summarize(
        within_slice_df, *[F.sum(name).alias(name) for name in ("pos", "neg", "wins")]
    )
    auc = try_divide(F.sum("wins"), F.sum(pos) * F.sum(neg))
    return (
        slice_totals_df.withColumn("wins", col("wins") + neg * slices.sum_before("pos"))
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            auc.alias("auc"),
        )
        .withColumn("no_skill_auc", when(col("auc").isNotNull(), NO_SKILL_AUC))
    )


def compute_roc_curve(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    drop_intermediate: bool = True,
) -> DataFrame:
    """Return ``fpr`` and ``tpr`` per ``threshold``, indexed by ``point_no`` starting at the origin (null threshold).

    ``drop_intermediate`` omits interior scores whose class counts equal those of the next lower score,
    since those points are collinear with their neighbours. Groups missing a class produce no rows.
    """
    counts_df, sort_key = _count_labels_by_score(df, label, score, by)
    slices = Slices(counts_df, sort_key, by)
    points_df = slices.accumulate(
        slices.rows, {"tp": "pos", "fp": "neg"}, peek=["pos", "neg"]
    )
    if drop_intermediate:
        pos, neg = col("pos"), col("neg")
        is_first = (col("tp") == pos) & (col("fp") == neg)
        points_df = points_df.where(
            is_first
            | ~(pos.eqNullSafe(col("next_pos")) & neg.eqNullSafe(col("next_neg")))
        )
    fpr = try_divide("fp", "fp_total")
    tpr = try_divide("tp", "tp_total")
    point = _build_roc_point(col("number"), col("threshold"), fpr, tpr)
    points_with_origin = when(
        col("number") == 1, array(_build_roc_point(0, None, 0, 0), point)
    ).otherwise(array(point))
    numbered_df = slices.accumulate(points_df, {"number": lit(1)})
    return numbered_df.select(
        *by, inline(when(fpr.isNotNull() & tpr.isNotNull(), points_with_origin))
    )


def no_skill_baseline(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ROC curves for the scores (``curve`` is ``model``) and for a constant score of 0 (``no_skill``)."""
    baseline_df = (
        df.where(is_evaluable(label, score))
        .groupBy(*by)
        .agg((F.min(label) < F.max(label)).alias("has_both_classes"))
        .where("has_both_classes")
        .select(
            *by,
            lit("no_skill").alias("curve"),
            inline(array(_build_roc_point(0, None, 0, 0), _build_roc_point(1, 0, 1, 1)))
        )
    )
    return baseline_df.unionByName(
        compute_roc_curve(df, label, score, by).withColumn("curve", lit("model"))
    )


def pr_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``precision`` and ``recall`` per distinct ``threshold``, down to the first that reaches full recall."""
    counts_df, sort_key = _count_labels_by_score(df, label, score, by)
    tp = col("tp")
    total_positives = col("tp_total")
    return (
        with_running_totals(counts_df, sort_key, {"tp": "pos", "fp": "neg"}, by)
        .where(tp - col("pos") < total_positives)
        .select(
            *by,
            "threshold",
            (tp / (tp + col("fp"))).alias("precision"),
            (tp / total_positives).alias("recall")
        )
    )


def _count_labels_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> tuple[DataFrame, SortKey]:
    """Return ``pos`` and ``neg`` counts per group and distinct score, and a sort key for descending score order."""
    valid_df = df.where(is_evaluable(label, score)).select(
        *by, label, column(score).cast("double").alias("threshold")
    )
    counts_df = valid_df.groupBy(*by, "threshold").agg(
        count_if(column(label) == 1).alias("pos"),
        count_if(column(label) == 0).alias("neg"),
    )
    return counts_df, build_value_sort_key(valid_df, "threshold", descending=True)


def _build_roc_point(
    point_no: int | Column,
    threshold: float | Column | None,
    fpr: float | Column,
    tpr: float | Column,
) -> Column:
    return struct(
        lit(point_no).cast("bigint").alias("point_no"),
        lit(threshold).cast("double").alias("threshold"),
        lit(fpr).cast("double").alias("fpr"),
        lit(tpr).cast("double").alias("tpr"),
    )
