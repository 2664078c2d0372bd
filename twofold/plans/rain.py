"""Train, validate and apply the forest that forecasts next-day rain."""

import contextlib
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from twofold.jobs.rain import (
    rain_roles,
    run_forecast_job,
    run_staged_training,
    train_model,
)
from twofold.models.forest import ForestSettings
from twofold.models.preparation import TablePreparation
from twofold.models.tabular import cross_validate, score_saved_model
from twofold.operators.curves import roc_auc
from twofold.sources.catalog import load_deliveries, load_table, table_path
from twofold.sources.tables import read_table, read_version, write_table
from twofold.sources.workspace import new_workspace_path


class InjectedFailure(Exception):
    """Ends an attempt on purpose, to show that the job recovers."""


def rain_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole rain job on the landed CSV lines, and return its evaluation report."""
    return run_forecast_job(
        spark,
        table_path(data_dir, "weather_csv_lines"),
        new_workspace_path(spark, "rain-forecast"),
    )


def rain_forest_train_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, and give every prepared row its probability and class."""
    output = new_workspace_path(spark, "rain-model")
    model = train_model(load_table(spark, data_dir, "weather_obs"), output)
    scored = model.classifier.transform(read_table(spark, f"{output}/prepared"))
    return scored.select("obs_id", "split", "label", "probability", "prediction")


def rain_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the forest's accuracy by three-fold stratified cross-validation."""
    history = load_table(spark, data_dir, "weather_obs")
    preparation = TablePreparation(rain_roles()).fit(history)
    return cross_validate(
        preparation.labelled_rows(preparation.encode(history)),
        "obs_id",
        ForestSettings(),
    )


def rain_score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then write forecasts for the feed's raw deliveries from the saved files alone."""
    output = new_workspace_path(spark, "rain-model")
    train_model(load_table(spark, data_dir, "weather_obs"), output)
    scored = score_saved_model(
        load_deliveries(spark, data_dir, ["obs_id", *rain_roles().inputs]),
        f"{output}/model",
    )
    forecasts = scored.select(
        "delivery_id", "obs_id", "scorable", "probability", "prediction"
    )
    return write_table(forecasts, f"{output}/forecasts")


def rain_job_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: stop the staged training halfway through writing the splits, and resume it.

    Reports the attempt that finished each stage, the rows that it stored, and the test AUC.
    """
    history_path = table_path(data_dir, "weather_obs")
    output = new_workspace_path(spark, "rain-stages")

    def stop(split: str) -> None:
        raise InjectedFailure(f"after writing the {split} rows")

    with contextlib.suppress(InjectedFailure):
        run_staged_training(spark, history_path, output, on_split_written=stop)
    stages = run_staged_training(spark, history_path, output)

    counts = [
        read_version(spark, version).select(
            lit(name).alias("stage"),
            lit(version.record["attempt"]).alias("attempt"),
            count("*").alias("n_rows"),
        )
        for name, version in stages.items()
    ]
    area = roc_auc(read_version(spark, stages["evaluate"]), "label", "probability")
    test_auc = area.select(lit("evaluate").alias("stage"), col("auc").alias("test_auc"))
    figures = functools.reduce(DataFrame.unionByName, counts).unionByName(
        test_auc, allowMissingColumns=True
    )
    return figures.groupBy("stage").agg(
        *[F.max(name).alias(name) for name in ("attempt", "n_rows", "test_auc")]
    )
