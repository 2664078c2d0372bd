"""CLI commands for weather data profiling and for random forest rain model training and scoring."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from twofold.jobs.profiling import run_profile_job
from twofold.jobs.rain import run_forecast_job
from twofold.jobs.tabular import TabularSettings
from twofold.models.forest import ForestSettings
from twofold.models.tabular import score_saved_model
from twofold.sources.tables import write_table


def rain_profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile weather CSV files and write the reports and plot data."""
    reports = run_profile_job(
        spark, options.data_path, options.output, options.by_header
    )
    return reports["missing_values"].orderBy("missing_rank")


def rain_train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train and evaluate a random forest rain classifier on weather CSV files."""
    forest_settings = ForestSettings(
        num_trees=options.num_trees,
        max_depth=options.max_depth,
        use_mllib=options.mllib,
    )
    settings = TabularSettings(forest=forest_settings)
    report_df = run_forecast_job(
        spark, options.data_path, options.output, settings, options.by_header
    )
    return report_df.orderBy("scope", "metric")


def rain_score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Forecast rain for a Parquet table of raw observations."""
    forecasts_df = write_table(
        score_saved_model(spark.read.parquet(options.input), options.model),
        options.output,
    )
    return forecasts_df.groupBy("scorable", "prediction").count()


def data_options(job: ArgumentParser) -> None:
    job.add_argument(
        "--data-path",
        required=True,
        help="headed CSV files, or a .parquet table of their lines",
    )
    job.add_argument(
        "--by-header",
        action="store_true",
        help="find columns by each file's header, not by their place",
    )


def training_options(job: ArgumentParser) -> None:
    job.add_argument("--num-trees", type=int, default=ForestSettings.num_trees)
    job.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    job.add_argument(
        "--mllib",
        action="store_true",
        help="grow the trees with MLlib, which bins a sample",
    )


def scoring_options(job: ArgumentParser) -> None:
    job.add_argument("--input", required=True, help="Parquet files of observations")
    job.add_argument(
        "--model", required=True, help="the folder `model` in the output of rain-train"
    )


COMMANDS = {
    rain_profile: [data_options],
    rain_train: [data_options, training_options],
    rain_score: [scoring_options],
}
