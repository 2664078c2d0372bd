"""CLI commands that stream Parquet files from an input directory and incrementally update ``<output>/table``.

Each query checkpoints to ``<output>/progress`` and resumes from there on restart.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from twofold.cli import rain, sentiment
from twofold.sources.catalog import MEASUREMENT_COLUMNS, SCHEMAS
from twofold.streaming.loading import start_csv_ingest, start_feed_upsert
from twofold.streaming.monitoring import (
    SMALL_STATE_PARTITIONS,
    start_daily_missing_report,
    start_daily_score_metrics,
    start_scaler_statistics,
)
from twofold.streaming.scoring import start_rain_scoring, start_sentiment_scoring


def stream_csv_ingest(spark: SparkSession, options: Namespace) -> None:
    """Ingest raw weather CSV lines into a typed table and quarantine invalid lines."""
    _run_streaming_job(spark, options, "weather_csv_lines", start_csv_ingest)


def stream_feed_upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert the latest version of each observation from the weather feed."""
    _run_streaming_job(spark, options, "weather_feed", start_feed_upsert)


def stream_missing_report(spark: SparkSession, options: Namespace) -> None:
    """Report missing values in the weather feed by day and column."""
    _run_streaming_job(spark, options, "weather_feed", start_daily_missing_report)


def stream_scaler_statistics(spark: SparkSession, options: Namespace) -> None:
    """Maintain running scaler statistics for incoming observations."""
    settings = {
        "cols": MEASUREMENT_COLUMNS,
        "state_partitions": options.state_partitions,
    }
    _run_streaming_job(
        spark, options, "weather_obs", start_scaler_statistics, **settings
    )


def stream_score_metrics(spark: SparkSession, options: Namespace) -> None:
    """Report daily metrics for each model from labeled scores."""
    _run_streaming_job(
        spark,
        options,
        "rain_scores",
        start_daily_score_metrics,
        state_partitions=options.state_partitions,
    )


def stream_rain_score(spark: SparkSession, options: Namespace) -> None:
    """Maintain a rain forecast for the latest version of each observation in the weather feed."""
    _run_streaming_job(
        spark, options, "weather_feed", start_rain_scoring, model_path=options.model
    )


def stream_sentiment_score(spark: SparkSession, options: Namespace) -> None:
    """Classify sentences as they arrive."""
    model = sentiment.load_trained_model(spark, options)
    _run_streaming_job(
        spark,
        options,
        "review_sentences",
        start_sentiment_scoring,
        model=model,
        maxlen=options.maxlen,
    )


def input_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--input", required=True, help="folder in which Parquet files land"
    )


def pace_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--once", action="store_true", help="stop once all landed files are done"
    )
    job.add_argument(
        "--max-files",
        type=int,
        help="files per micro-batch; a backlog is worked off in several",
    )


def state_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--state-partitions",
        type=int,
        default=SMALL_STATE_PARTITIONS,
        help="fixed by the first start",
    )


def _run_streaming_job(
    spark: SparkSession,
    options: Namespace,
    table: str,
    start_job: Callable[..., StreamingQuery],
    **arguments: object,
) -> None:
    """Run a streaming query over the input directory, reading its Parquet files with the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    if options.max_files:
        reader = reader.option("maxFilesPerTrigger", options.max_files)
    stream_df = reader.parquet(options.input)
    query = start_job(
        stream_df, f"{options.output}/progress", f"{options.output}/table", **arguments
    )
    try:
        if options.once:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


COMMANDS = {
    stream_csv_ingest: [input_options, pace_options],
    stream_feed_upsert: [input_options, pace_options],
    stream_missing_report: [input_options, pace_options],
    stream_scaler_statistics: [input_options, pace_options, state_options],
    stream_score_metrics: [input_options, pace_options, state_options],
    stream_rain_score: [rain.scoring_options, pace_options],
    stream_sentiment_score: [
        sentiment.encoder_options,
        sentiment.scoring_options,
        pace_options,
    ],
}
