"""Replay the stored tables through the streaming jobs, restarting halfway, and return their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.streaming import StreamingQuery

from twofold.cluster import repartition_small_scan
from twofold.jobs.rain import train_model
from twofold.models.checkpoints import CheckpointStore
from twofold.operators.profiling import ensure_row_per_column
from twofold.plans.sentences import BASE_CHECKPOINT, SEQUENCE_LENGTHS, load_corpus
from twofold.sources.catalog import MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS, load_table
from twofold.sources.ingest import STATUS
from twofold.sources.tables import read_table
from twofold.sources.workspace import new_workspace_path
from twofold.streaming.loading import (
    read_ingested,
    observation_table,
    start_csv_ingest,
    start_feed_upsert,
)
from twofold.streaming.monitoring import (
    daily_metrics_table,
    daily_missing_table,
    start_daily_missing_report,
    start_daily_score_metrics,
    start_scaler_statistics,
)
from twofold.streaming.replay import replay
from twofold.streaming.scoring import start_rain_scoring, start_sentiment_scoring


def stream_weather_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather CSV lines as a stream, and summarise the accepted and quarantined records per file."""
    path = _replay_through_job(
        repartition_small_scan(
            load_table(spark, data_dir, "weather_csv_lines"), "line_id"
        ),
        start_csv_ingest,
    )
    is_accepted = col(STATUS) == "accepted"
    n_missing = sum(col(name).isNull().cast("int") for name in OBSERVATION_COLUMNS)
    by_file = read_ingested(spark, path).table.groupBy("file_name")
    return by_file.agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        count_if(is_accepted & (col("rain_tomorrow") == "Yes")).alias("rainy_labels"),
        F.sum(when(is_accepted, n_missing).otherwise(0)).alias("missing_values"),
    )


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each observation, handling duplicate, late and out-of-order deliveries."""
    path = _replay_through_job(
        load_table(spark, data_dir, "weather_feed"), start_feed_upsert
    )
    return observation_table(path).read(spark).drop("issued_at")


def stream_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the feed's missing values per day and column, flagging the days on which a column is sparse."""
    path = _replay_through_job(
        load_table(spark, data_dir, "weather_feed"), start_daily_missing_report
    )
    return (
        daily_missing_table(path)
        .read(spark)
        .drop("ordinal")
        .withColumnRenamed("n_rows", "deliveries")
    )


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the measurements' scaler statistics incrementally, without rereading earlier observations."""
    path = _replay_through_job(
        load_table(spark, data_dir, "weather_obs"),
        start_scaler_statistics,
        cols=MEASUREMENT_COLUMNS,
    )
    statistics = ensure_row_per_column(read_table(spark, path), MEASUREMENT_COLUMNS)
    return statistics.select(
        "column_name", "n_values", "mean", "scale", "min_value", "max_value"
    )


def stream_daily_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each model's daily accuracy and alert precision, including late-arriving outcomes."""
    path = _replay_through_job(
        load_table(spark, data_dir, "rain_scores"), start_daily_score_metrics
    )
    return (
        daily_metrics_table(path)
        .read(spark)
        .drop("n_rows", "precision", "recall", "f1")
    )


def stream_rain_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then upsert the latest forecast for each observation as deliveries arrive."""
    training_dir = new_workspace_path(spark, "rain-model")
    train_model(load_table(spark, data_dir, "weather_obs"), training_dir)
    path = _replay_through_job(
        load_table(spark, data_dir, "weather_feed"),
        start_rain_scoring,
        model_path=f"{training_dir}/model",
    )
    return observation_table(path).read(spark).drop("issued_at")


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify sentences with the base checkpoint as they arrive, writing each prediction exactly once."""
    checkpoint = CheckpointStore(spark, data_dir).load(BASE_CHECKPOINT)
    path = _replay_through_job(
        load_corpus(spark, data_dir),
        start_sentiment_scoring,
        model=checkpoint,
        maxlen=SEQUENCE_LENGTHS.val,
    )
    return spark.read.parquet(path)


def _replay_through_job(
    df: DataFrame, start_job: Callable[..., StreamingQuery], **job_kwargs: object
) -> str:
    """Replay a DataFrame through a streaming job, and return the job's output path."""
    work_dir = new_workspace_path(df.sparkSession, "stream")
    replay(df, partial(start_job, path=f"{work_dir}/output", **job_kwargs), work_dir)
    return f"{work_dir}/output"
