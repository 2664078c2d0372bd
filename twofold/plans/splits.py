"""Split rows for training, cross-validation and batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_divide

from twofold.functions.classification import is_labelled
from twofold.operators.profiling import count_rows
from twofold.operators.sampling import (
    N_FOLDS,
    count_batches,
    shuffle_rows,
    assign_stratified_folds,
    train_test_split,
)
from twofold.operators.scaling import compute_fold_scaler_statistics
from twofold.sources.catalog import MEASUREMENT_COLUMNS, load_table

SHUFFLED_EPOCHS = 2


def weather_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random split of the observations into exactly 70% train and 30% test."""
    return train_test_split(
        load_table(spark, data_dir, "weather_obs").select("obs_id", "rain_tomorrow"),
        "obs_id",
    )


def weather_stable_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split approximately 70/30, keeping assignments stable as the table grows and corrections arrive."""
    history = load_table(spark, data_dir, "weather_obs").select(
        lit("history").alias("origin"), "obs_id"
    )
    feed = (
        load_table(spark, data_dir, "weather_feed")
        .select(lit("feed").alias("origin"), "obs_id")
        .distinct()
    )
    return train_test_split(history.unionByName(feed), "obs_id", exact=False)


def weather_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled observations to three stratified folds, without randomising their order."""
    return _load_observations_with_folds(spark, data_dir).select(
        "obs_id", "rain_tomorrow", "fold"
    )


def weather_fold_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics for each held-out fold using only the other folds."""
    statistics = compute_fold_scaler_statistics(
        _load_observations_with_folds(spark, data_dir), MEASUREMENT_COLUMNS, N_FOLDS
    )
    return statistics.select("fold", "column_name", "n_values", "mean", "scale")


def sentence_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count of each split, and the class balance and batch count of its labelled sentences."""
    sentences = load_table(spark, data_dir, "review_sentences")
    label = col("label")
    n_labelled = col("positives") + col("negatives")
    return count_rows(
        sentences, ["split"], positives=label == 1, negatives=label == 0
    ).withColumns(
        {
            "unlabelled": col("n_rows") - n_labelled,
            "positive_share": try_divide("positives", n_labelled),
            "n_batches": count_batches(n_labelled),
        }
    )


def sentence_epoch_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshuffle the training sentences reproducibly for each epoch, and assign them to batches."""
    train_df = load_table(spark, data_dir, "review_sentences").where(
        (col("split") == "train") & is_labelled()
    )
    shuffled = shuffle_rows(train_df, "sentence_id", SHUFFLED_EPOCHS)
    return shuffled.select(
        "epoch", "sentence_id", "label", col("position").alias("place"), "batch_id"
    )


def _load_observations_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = load_table(spark, data_dir, "weather_obs").where(
        col("rain_tomorrow").isNotNull()
    )
    return assign_stratified_folds(labelled, "rain_tomorrow", "obs_id")
