"""Approximate ROC curves and AUC with bounded error, in one pass that shuffles sketches instead of rows.

Each class in a group is summarised by 2,000 evenly spaced quantiles of its scores. Their CDF is
within 0.0005 of the true one at every score (half a quantile step plus the sketch's rank error),
even for tied or tightly clustered scores. The error is therefore at most 0.0005 for TPR and FPR, and
at most 0.001 for AUC.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    try_divide,
    when,
)

from twofold.cluster import aggregation_salt
from twofold.functions.classification import is_evaluable
from twofold.functions.columns import array_literal, column

_N_QUANTILES = 2000
# A KLL sketch of this size has a rank error below 0.00025, with 99% confidence.
_SKETCH_SIZE = 20_000


def approx_roc_auc(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``approx_auc`` (null unless both classes are present) and exact ``positives`` and ``negatives`` counts."""
    u_statistic = F.sum(col("neg") * (col("tp") - col("pos") / 2))
    return (
        _approx_roc_segments(df, label, score, by)
        .groupBy(*by, "positives", "negatives")
        .agg(try_divide(u_statistic, F.sum("pos") * F.sum("neg")).alias("approx_auc"))
    )


def approx_roc_curve(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate ``tpr`` at each ``fpr_percent`` from 0 to 100, and include the exact class counts.

    On a vertical segment, the highest TPR is returned. Groups missing either class produce no rows.
    """
    quantiles_per_pct = _N_QUANTILES // 100
    fp, neg = col("fp"), col("neg")
    start_pct = ceil((fp - neg) / quantiles_per_pct).cast("int")
    end_pct = floor(fp / quantiles_per_pct).cast("int")
    remaining_fraction = coalesce(
        try_divide(fp - col("fpr_percent") * quantiles_per_pct, neg), lit(0.0)
    )
    return (
        _approx_roc_segments(df, label, score, by)
        .where((col("positives") > 0) & (col("negatives") > 0))
        .withColumn(
            "fpr_percent",
            explode(when(start_pct <= end_pct, sequence(start_pct, end_pct))),
        )
        .groupBy(*by, "fpr_percent", "positives", "negatives")
        .agg(
            F.max((col("tp") - remaining_fraction * col("pos")) / _N_QUANTILES).alias(
                "tpr"
            )
        )
        .select(*by, "fpr_percent", "tpr", "positives", "negatives")
    )


def _approx_roc_segments(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Build the ROC curve from the score quantiles, with at most 4,000 segments per group.

    Each segment has height ``pos`` and width ``neg``, measured in quantiles, and ends at ``(fp, tp)``.
    """
    midpoints = array_literal(
        [(i + 0.5) / _N_QUANTILES for i in range(_N_QUANTILES)], "double"
    )
    is_positive = column(label) == 1
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(desc("quantile")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.where(is_evaluable(label, score))
        .withColumn("_lane", aggregation_salt(df.sparkSession))
        .groupBy(*by, label, "_lane")
        .agg(kll_sketch_agg_double(score, _SKETCH_SIZE).alias("sketch"))
        .groupBy(*by, label)
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("n_rows", kll_sketch_get_n_double("sketch"))
        .withColumn("quantiles", kll_sketch_get_quantile_double("sketch", midpoints))
        .withColumn(
            "positives",
            F.sum(when(is_positive, col("n_rows")).otherwise(0)).over(group_window),
        )
        .withColumn("negatives", F.sum("n_rows").over(group_window) - col("positives"))
        .withColumn("quantile", explode("quantiles"))
        .groupBy(*by, "positives", "negatives", "quantile")
        .agg(count_if(is_positive).alias("pos"), count_if(~is_positive).alias("neg"))
        .withColumns(
            {
                "tp": F.sum("pos").over(cumulative_window),
                "fp": F.sum("neg").over(cumulative_window),
            }
        )
    )
