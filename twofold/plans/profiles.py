"""Profile the historical weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twofold.jobs.profiling import PREVIEW_ROWS, build_encoded_features
from twofold.operators.binning import compute_histograms, compute_pair_grid
from twofold.operators.cleaning import nans_to_nulls
from twofold.operators.profiling import (
    QUARTILES,
    approx_describe,
    approx_distinct_counts,
    describe,
    get_distinct_values,
    is_sparse,
    build_missing_report,
    rank_missing,
)
from twofold.operators.sampling import head
from twofold.sources.catalog import MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS, load_table


def weather_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measurement."""
    summary = describe(load_table(spark, data_dir, "weather_obs"), MEASUREMENT_COLUMNS)
    return summary.select(
        "column_name", "n_values", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def weather_describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max and approximate quartiles of each measurement in a single pass."""
    summary = approx_describe(
        load_table(spark, data_dir, "weather_obs"), MEASUREMENT_COLUMNS
    )
    return summary.select(
        "column_name", "n_values", "min_value", *QUARTILES, "max_value"
    )


def weather_profile_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measurement by location to find stations with missing sensors or anomalous readings."""
    summary = describe(
        load_table(spark, data_dir, "weather_obs"),
        MEASUREMENT_COLUMNS,
        ["location"],
        {"median": 0.5},
    )
    sparse = is_sparse(col("n_missing") / col("n_rows")).alias("sparse")
    return summary.select(
        "location",
        "column_name",
        "n_rows",
        "n_missing",
        sparse,
        "mean",
        "min_value",
        "median",
        "max_value",
    )


def weather_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank columns by missing-value count, and flag those too sparse to use."""
    report = build_missing_report(
        load_table(spark, data_dir, "weather_obs"), OBSERVATION_COLUMNS
    )
    return rank_missing(report.select("column_name", "total", "fraction", "sparse"))


def weather_distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct locations in order of first appearance, with their row counts."""
    locations = get_distinct_values(
        load_table(spark, data_dir, "weather_obs"), "location", "obs_id"
    )
    return locations.withColumnRenamed("first_id", "first_obs_id")


def weather_distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidates for one-hot encoding."""
    return approx_distinct_counts(
        load_table(spark, data_dir, "weather_obs"), OBSERVATION_COLUMNS
    )


def weather_encoded_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position, name, type and non-missing count of each column after pruning and one-hot encoding."""
    return build_encoded_features(load_table(spark, data_dir, "weather_obs"), "obs_id")


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each non-sparse measurement."""
    return compute_histograms(
        load_table(spark, data_dir, "weather_obs"), MEASUREMENT_COLUMNS
    )


def weather_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 10x10 bins for each pair of non-sparse measurements."""
    return compute_pair_grid(
        load_table(spark, data_dir, "weather_obs"), MEASUREMENT_COLUMNS
    )


def weather_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 observations in file order, for inspection and plotting."""
    preview = head(load_table(spark, data_dir, "weather_obs"), "obs_id", PREVIEW_ROWS)
    return nans_to_nulls(preview.select("obs_id", "row_no", *OBSERVATION_COLUMNS))
