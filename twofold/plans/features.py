"""Clean, encode and scale weather observations, and apply the fitted transformations to new deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from twofold.functions.categories import cast_to_string
from twofold.jobs.rain import rain_roles, store_prepared
from twofold.models.preparation import TablePreparation
from twofold.operators.cleaning import (
    attach_columns,
    drop_columns,
    drop_missing_rows,
    drop_sparse_columns,
    nans_to_nulls,
)
from twofold.operators.encoding import (
    binarize_label,
    compute_category_coverage,
    one_hot_encode,
)
from twofold.operators.profiling import describe_schema
from twofold.operators.scaling import fit_scaling, standard_scale
from twofold.operators.versions import get_latest_versions, upsert_rows
from twofold.sources.catalog import (
    DATE_LOCATION_COLUMNS,
    WIND_DIRECTION_COLUMNS,
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
    RAIN_FLAG_COLUMNS,
    VERSION_ORDER,
    load_deliveries,
    load_table,
)
from twofold.sources.tables import write_table
from twofold.sources.workspace import new_workspace_path


def weather_drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop sparse columns from the observations, write the table and describe its schema."""
    pruned = drop_sparse_columns(
        load_table(spark, data_dir, "weather_obs"), keep=["obs_id", "rain_tomorrow"]
    )
    return describe_schema(write_table(pruned, new_workspace_path(spark, "pruned")))


def weather_drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the date and location columns, and any row with a missing measurement or rain flag."""
    observations = drop_columns(
        load_table(spark, data_dir, "weather_obs"), DATE_LOCATION_COLUMNS
    )
    return drop_missing_rows(observations, [*MEASUREMENT_COLUMNS, *RAIN_FLAG_COLUMNS])


def weather_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the three wind direction columns using categories fitted on the historical data."""
    return one_hot_encode(
        load_table(spark, data_dir, "weather_obs"), WIND_DIRECTION_COLUMNS
    ).select("obs_id", "indicators", "active")


def weather_binarize_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binarize the rain flags with fitted classes. Missing counts as a class for the feature, but not the label."""
    history = load_table(spark, data_dir, "weather_obs")
    flags = history.select(
        "obs_id",
        cast_to_string(history.schema["rain_today"]).alias("today_text"),
        "rain_tomorrow",
    )
    return binarize_label(
        flags, {"today_text": "today_code", "rain_tomorrow": "tomorrow_code"}
    ).drop("rain_tomorrow")


def weather_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise historical and feed measurements using statistics fitted on the historical data."""
    history = load_table(spark, data_dir, "weather_obs")
    deliveries = load_deliveries(spark, data_dir, MEASUREMENT_COLUMNS)
    history_rows = history.select(
        lit("history").alias("origin"),
        col("obs_id").alias("row_id"),
        *MEASUREMENT_COLUMNS
    )
    feed_rows = deliveries.select(
        lit("feed").alias("origin"),
        col("delivery_id").alias("row_id"),
        *MEASUREMENT_COLUMNS
    )
    return standard_scale(
        history_rows.unionByName(feed_rows),
        MEASUREMENT_COLUMNS,
        fit_scaling(history, MEASUREMENT_COLUMNS),
    )


def weather_prepare_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and encode the historical data, and write train and test tables of features and labels."""
    _, prepared = store_prepared(
        load_table(spark, data_dir, "weather_obs"),
        new_workspace_path(spark, "prepared"),
    )
    return prepared


def feed_prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature vectors for new deliveries with the same layout as the training table."""
    roles = rain_roles()
    preparation = TablePreparation(roles).fit(
        load_table(spark, data_dir, "weather_obs")
    )
    prepared = preparation.transform(
        load_deliveries(spark, data_dir, ["obs_id", *roles.inputs])
    )
    return prepared.select("delivery_id", "obs_id", "features", "n_unseen")


def feed_category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wind directions in the historical data and the feed to find categories unseen in training."""
    history = load_table(spark, data_dir, "weather_obs")
    deliveries = load_deliveries(spark, data_dir, WIND_DIRECTION_COLUMNS)
    coverage = compute_category_coverage(history, deliveries, WIND_DIRECTION_COLUMNS)
    return coverage.withColumnsRenamed(
        {"fitted_rows": "history_rows", "new_rows": "feed_deliveries"}
    )


def feed_attach_stored_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored rain flags to each delivery, and flag corrections that change the label."""
    stored_flags = load_table(spark, data_dir, "weather_obs").select(
        "obs_id",
        lit(True).alias("known"),
        col("rain_today").alias("stored_today"),
        col("rain_tomorrow").alias("stored_tomorrow"),
    )
    deliveries = load_deliveries(spark, data_dir, ["obs_id", *RAIN_FLAG_COLUMNS])
    joined = attach_columns(
        deliveries, stored_flags, "obs_id", ["known", "stored_today", "stored_tomorrow"]
    )
    label_differs = ~col("rain_tomorrow").eqNullSafe(col("stored_tomorrow"))
    return joined.na.fill({"known": False}).withColumn(
        "label_changed", col("known") & label_differs
    )


def weather_merge_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery for each observation into a copy of the history table."""
    path = new_workspace_path(spark, "history")
    target = write_table(load_table(spark, data_dir, "weather_obs"), path)
    latest = get_latest_versions(
        load_table(spark, data_dir, "weather_feed"), ["obs_id"], VERSION_ORDER
    )
    merged = upsert_rows(target, latest, "obs_id").select(
        "obs_id", "outcome", *OBSERVATION_COLUMNS
    )
    return write_table(nans_to_nulls(merged), path)
