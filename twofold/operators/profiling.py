"""Column profiling: missing values, summary statistics and distinct values."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    count,
    count_if,
    desc,
    floor,
    isnan,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    row_number,
    sqrt,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from twofold.cluster import aggregation_salt
from twofold.functions.columns import (
    array_literal,
    column,
    numeric_columns,
    require_columns,
)
from twofold.functions.missing import finite, nan_to_null
from twofold.operators.ordering import (
    with_positions,
    with_running_totals,
    build_value_sort_key,
)

SPARSE_THRESHOLD = 0.15
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# Instrument readings have low cardinality. Smaller slices would only add rows to the slice summary.
VALUES_PER_SLICE = 2000

# A KLL sketch of this size has a rank error of about 0.0004, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8000
# A theta sketch of 2^14 entries is exact up to that count, and has a standard error of 0.8% above it.
_DISTINCT_SKETCH_BITS = 14


def aggregate_per_column(
    df: DataFrame,
    cols: Sequence[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and column, with ``column_name``, ``ordinal``, ``n_rows`` and the named aggregates.

    All columns are aggregated in a single pass, and only the aggregated rows are unpivoted.
    """
    require_columns(df, cols)
    agg_structs = [
        struct(*[expr.alias(alias) for alias, expr in build_aggregates(name).items()])
        for name in cols
    ]
    group_cols = [column(name) for name in by]
    wide_df = df.groupBy(*group_cols).agg(
        count("*").alias("n_rows"), array(*agg_structs).alias("_reports")
    )
    return wide_df.select(*group_cols, "n_rows", posexplode("_reports")).select(
        *group_cols,
        array_literal(cols, "string")[F.col("pos")].alias("column_name"),
        (F.col("pos") + 1).alias("ordinal"),
        "n_rows",
        "col.*",
    )


def unpivot_numeric_columns(
    df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, with a 0-based ``column_no`` and the ``value`` as a double.

    Several aggregates on each of many columns exceed the limits of whole-stage code generation. Grouping by
    ``column_no`` needs each aggregate only once, and still gets partial aggregation before the shuffle.
    """
    require_columns(df, cols)
    return df.select(
        *by,
        posexplode(array(*map(column, cols)).cast("array<double>")).alias(
            "column_no", "value"
        ),
    )


def with_column_names(report_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``."""
    return report_df.withColumn(
        "column_name", array_literal(cols, "string")[F.col("column_no")]
    ).drop("column_no")


def ensure_row_per_column(report_df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ensure an ungrouped report has a row for each column, with counts of 0 if the table was empty."""
    names_df = report_df.sparkSession.tvf.explode(array_literal(cols, "string")).toDF(
        "column_name"
    )
    count_cols = [name for name, data_type in report_df.dtypes if data_type == "bigint"]
    return names_df.join(report_df, "column_name", "left").na.fill(0, count_cols)


def count_rows(
    df: DataFrame, by: Sequence[str] = (), **conditions: Column
) -> DataFrame:
    """Return ``n_rows`` per group, plus a count of matching rows for each named condition."""
    counts = [count_if(condition).alias(name) for name, condition in conditions.items()]
    return df.groupBy(*by).agg(count("*").alias("n_rows"), *counts)


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's ``ordinal``, ``data_type`` and ``non_missing`` count, along with the table's ``n_rows``."""

    def build_aggregates(name: str) -> dict[str, Column]:
        field = df.schema[name]
        return {
            "data_type": lit(field.dataType.simpleString()),
            "non_missing": count(nan_to_null(field)),
        }

    return aggregate_per_column(df, df.columns, build_aggregates).select(
        "column_name", "ordinal", "data_type", "n_rows", "non_missing"
    )


def count_nulls(
    df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Count null or NaN values per group and column, as ``total``."""
    cols = [name for name in df.columns if name not in by] if cols is None else cols
    counts_df = aggregate_per_column(
        df, cols, lambda name: {"_present": count(nan_to_null(df.schema[name]))}, by
    )
    return counts_df.withColumn("total", F.col("n_rows") - F.col("_present")).drop(
        "_present"
    )


def compute_null_fractions(
    df: DataFrame, cols: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Extend ``count_nulls`` with ``fraction``, the proportion of rows with a missing value, from 0 to 1."""
    return count_nulls(df, cols, by).withColumn(
        "fraction", try_divide("total", "n_rows")
    )


def build_missing_report(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Extend ``compute_null_fractions`` with a ``sparse`` flag for fractions strictly above the threshold."""
    return compute_null_fractions(df, cols, by).withColumn(
        "sparse", is_sparse(F.col("fraction"), threshold)
    )


def is_sparse(missing_fraction: Column, threshold: float = SPARSE_THRESHOLD) -> Column:
    """Check whether the missing fraction exceeds the threshold. A null fraction (empty table) is not sparse."""
    return coalesce(missing_fraction > threshold, lit(False))


def rank_missing(report_df: DataFrame) -> DataFrame:
    """Add ``missing_rank`` to a report with one row per column: 1 for the most missing values, ties broken by name."""
    return report_df.withColumn(
        "missing_rank", row_number().over(Window.orderBy(desc("total"), "column_name"))
    )


def find_sparse_columns(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    threshold: float = SPARSE_THRESHOLD,
) -> list[str]:
    """Return the names of the columns whose missing fraction exceeds the threshold, in column order."""
    sparse_df = (
        build_missing_report(df, cols, threshold=threshold)
        .where("sparse")
        .select("ordinal", "column_name")
    )
    return [name for _, name in sorted(sparse_df.collect())]


def describe(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute exact summary statistics of the finite values, per group and numeric column.

    Returns ``n_rows``, ``n_missing``, ``n_values``, ``mean``, the sample standard deviation ``std``, ``min_value``,
    ``max_value`` and one column per named quantile, linearly interpolated between neighbouring values.

    Spark's ``percentile`` holds all of a group's distinct values in one task. This function counts duplicate
    values before the shuffle and ranks the distinct ones in slices, so it scales to groups of any size.
    """
    cols = numeric_columns(df, exclude=by) if cols is None else cols
    long_df = unpivot_numeric_columns(df, cols, by)
    group_keys = [*by, "column_no"]
    finite_value = finite("value")
    frequency = when(finite_value.isNotNull(), F.col("count")).otherwise(0)
    value_counts_df = long_df.groupBy(*group_keys, "value").count()
    sort_key = build_value_sort_key(long_df, "value", min_range_size=VALUES_PER_SLICE)
    cumulative_df = with_running_totals(
        value_counts_df,
        sort_key,
        {"n": frequency, "sum": frequency * finite_value},
        group_keys,
    )
    mean = try_divide("sum_total", "n_total")

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(F.col("n") > rank, finite_value))

    def interpolate_quantile(probability: float) -> Column:
        rank = probability * (F.col("n_total") - 1)
        lower = value_at_rank(floor(rank))
        upper = value_at_rank(ceil(rank))
        return lower + F.max(rank - floor(rank)) * (upper - lower)

    summary_df = cumulative_df.groupBy(*group_keys).agg(
        F.sum("count").alias("n_rows"),
        F.sum(
            when(isnull("value") | isnan("value"), F.col("count")).otherwise(0)
        ).alias("n_missing"),
        F.sum(frequency).alias("n_values"),
        F.max(mean).alias("mean"),
        sqrt(
            try_divide(
                F.sum(frequency * (finite_value - mean) ** 2), F.sum(frequency) - 1
            )
        ).alias("std"),
        F.min(finite_value).alias("min_value"),
        *[
            interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        ],
        F.max(finite_value).alias("max_value"),
    )
    return (
        with_column_names(summary_df, cols)
        if by
        else ensure_row_per_column(with_column_names(summary_df, cols), cols)
    )


def approx_describe(
    df: DataFrame, cols: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Summarise finite values in one pass: exact ``n_values``, ``min_value`` and ``max_value``, and approximate quantiles."""

    def build_aggregates(value: Column) -> dict[str, Column]:
        sketch = kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE)
        return {
            "n_values": count(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
            "sketch": sketch,
        }

    merged_df = _aggregate_per_merge_bucket(df, cols, finite, build_aggregates).agg(
        F.sum("n_values").alias("n_values"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantile_cols = {
        name: when(
            F.col("n_values") > 0,
            kll_sketch_get_quantile_double("sketch", lit(probability)),
        )
        for name, probability in quantiles.items()
    }
    return ensure_row_per_column(
        merged_df.withColumns(quantile_cols).drop("sketch"), cols
    )


def get_distinct_values(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Return a column's distinct values, including null, with ``first_id``, ``n_rows`` and an ``ordinal`` by first id."""
    distinct_df = df.groupBy(col).agg(
        F.min(id_col).alias(id_col), count("*").alias("n_rows")
    )
    return with_positions(distinct_df, build_value_sort_key(df, id_col)).select(
        (F.col("position") + 1).alias("ordinal"),
        col,
        F.col(id_col).alias("first_id"),
        "n_rows",
    )


def approx_distinct_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``non_missing`` and ``approx_distinct`` per column, using sketches insensitive to duplicates and row order."""

    def hash_column(name: str) -> Column:
        """Hash non-missing values, because sketches would otherwise skip empty strings."""
        return when(nan_to_null(df.schema[name]).isNotNull(), xxhash64(column(name)))

    def build_aggregates(value: Column) -> dict[str, Column]:
        return {
            "non_missing": count(value),
            "sketch": theta_sketch_agg(value, _DISTINCT_SKETCH_BITS),
        }

    merged_df = _aggregate_per_merge_bucket(
        df, cols, hash_column, build_aggregates
    ).agg(
        F.sum("non_missing").alias("non_missing"),
        theta_sketch_estimate(theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)).alias(
            "approx_distinct"
        ),
    )
    return ensure_row_per_column(merged_df, cols)


def _aggregate_per_merge_bucket(
    df: DataFrame,
    cols: Sequence[str],
    preprocess: Callable[[str], Column],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> GroupedData:
    """Compute partial aggregates per salt bucket, and group them by column for the final merge.

    Spark runs sketch aggregations in interpreted mode, so values are preprocessed in an earlier, code-generated step.
    """
    require_columns(df, cols)
    salted_df = df.select(
        aggregation_salt(df.sparkSession).alias("_lane"),
        *[preprocess(name).alias(name) for name in cols],
    )
    return aggregate_per_column(
        salted_df, cols, lambda name: build_aggregates(column(name)), ["_lane"]
    ).groupBy("column_name")
