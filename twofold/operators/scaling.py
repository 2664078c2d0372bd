"""Standardise numeric columns using their mean and population standard deviation."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    count,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from twofold.cluster import create_local_dataframe
from twofold.functions.missing import finite
from twofold.functions.vectors import array_sum
from twofold.operators.profiling import with_column_names, unpivot_numeric_columns

# Maps column name to (mean, scale); both are None for a column without finite values.
Scaling = Mapping[str, tuple[float | None, float | None]]


def moment_aggregates(value: Column) -> list[Column]:
    """Return the aggregates needed for scaling. They can be merged across batches and across groups."""
    return [
        count(value).alias("n_values"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    ]


def with_scale(stats_df: DataFrame) -> DataFrame:
    """Add ``scale`` to ``moment_aggregates`` results: the population standard deviation, or 1 for a constant column.

    Constant columns are detected by comparing min and max, because rounding error can give them a tiny variance.
    """
    is_constant = (col("min_value") == col("max_value")) | (col("variance") == 0)
    return stats_df.withColumn(
        "scale", when(is_constant, 1.0).otherwise(sqrt("variance"))
    )


def compute_scaler_statistics(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``moment_aggregates`` and ``scale`` over finite values, per group and column. Supports streaming DataFrames."""
    stats_df = (
        unpivot_numeric_columns(df, cols, by)
        .groupBy(*by, "column_no")
        .agg(*moment_aggregates(finite("value")))
    )
    return with_scale(with_column_names(stats_df, cols))


def compute_fold_scaler_statistics(
    df: DataFrame, cols: Sequence[str], k: int
) -> DataFrame:
    """For each ``fold`` from 0 to ``k - 1`` and each column, compute scaler statistics over all the other folds.

    Rows are aggregated once, by their own fold. The per-fold moments are then pooled using the law of
    total variance.
    """
    fold_stats_df = compute_scaler_statistics(df, cols, ["fold"]).select(
        "column_name", struct("*").alias("part")
    )
    fold_column_pairs = [
        {"fold": fold, "column_name": name} for fold in range(k) for name in cols
    ]
    has_training_data = (col("part.fold") != col("fold")) & (col("part.n_values") > 0)
    training_stats_df = (
        create_local_dataframe(
            df.sparkSession, fold_column_pairs, "fold int, column_name string"
        )
        .join(fold_stats_df, "column_name", "left")
        .groupBy("fold", "column_name")
        .agg(collect_list(when(has_training_data, col("part"))).alias("parts"))
    )

    def weighted_mean(value_fn: Callable[[Column], Column]) -> Column:
        return try_divide(
            array_sum(
                transform("parts", lambda stats: stats.n_values * value_fn(stats))
            ),
            "n_values",
        )

    pooled_df = (
        training_stats_df.withColumn(
            "n_values", array_sum(col("parts.n_values")).cast("bigint")
        )
        .withColumn("mean", weighted_mean(lambda stats: stats.mean))
        .withColumn(
            "variance",
            weighted_mean(
                lambda stats: stats.variance + (stats.mean - col("mean")) ** 2
            ),
        )
        .withColumns(
            {
                "min_value": array_min("parts.min_value"),
                "max_value": array_max("parts.max_value"),
            }
        )
    )
    return with_scale(pooled_df).drop("parts")


def fit_scaling(df: DataFrame, cols: Sequence[str]) -> Scaling:
    """Fit each column's mean and scale in one pass."""
    stats_rows = (
        compute_scaler_statistics(df, cols)
        .select("column_name", "mean", "scale")
        .collect()
    )
    return dict.fromkeys(cols, (None, None)) | {
        name: (mean, scale) for name, mean, scale in stats_rows
    }


def standard_scale(
    df: DataFrame, cols: Sequence[str], scaling: Scaling | None = None
) -> DataFrame:
    """Replace columns with ``(value - mean) / scale``, fitting on ``df`` unless ``scaling`` is provided.

    Non-finite values become null.
    """
    scaling = fit_scaling(df, cols) if scaling is None else scaling

    def scale_column(name: str) -> Column:
        mean, scale = scaling[name]
        return (finite(name) - mean) / scale

    return df.withColumns({name: scale_column(name) for name in cols})
