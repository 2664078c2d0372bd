"""Forecast next-day rain from daily weather observations."""

from collections.abc import Callable
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twofold.cluster import repartition_small_scan
from twofold.jobs.run import JobRun, landed_files
from twofold.jobs.tabular import TabularSettings, tabular_classification
from twofold.models.preparation import (
    ColumnRoles,
    TablePreparation,
    TablePreparationModel,
    prepare_table,
)
from twofold.models.tabular import TabularModel, fit_pipeline, save_model
from twofold.operators.cleaning import drop_columns, drop_sparse_columns
from twofold.operators.sampling import train_test_split
from twofold.sources.catalog import (
    DATE_LOCATION_COLUMNS,
    WIND_DIRECTION_COLUMNS,
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_HEADER,
    OBSERVATION_SCHEMA,
)
from twofold.sources.csv_files import parse_csv_lines, parse_csv_lines_by_header
from twofold.sources.ingest import STATUS, Ingested, with_status
from twofold.sources.lines import open_lines
from twofold.sources.tables import (
    Record,
    Version,
    read_split,
    read_version,
    write_parquet,
    write_splits,
)

DEFAULT_SETTINGS = TabularSettings()


def rain_roles(id_col: str = "obs_id") -> ColumnRoles:
    """The day and the place are left out, so that the model learns from the weather alone."""
    return ColumnRoles(
        id_col,
        "rain_tomorrow",
        numeric=MEASUREMENT_COLUMNS,
        flags=["rain_today"],
        categorical=WIND_DIRECTION_COLUMNS,
    )


def parse_observation_lines(lines: DataFrame, by_header: bool = False) -> DataFrame:
    """Landed weather lines as typed rows that are marked accepted or quarantined.

    Fields map to the columns in order, which also works on a stream, or with ``by_header`` by each file's own header.
    """
    if by_header:
        return with_status(
            parse_csv_lines_by_header(lines, OBSERVATION_SCHEMA, OBSERVATION_HEADER)
        )
    return with_status(parse_csv_lines(lines, OBSERVATION_SCHEMA))


def ingest_observations(
    run: JobRun, data_path: str, by_header: bool = False
) -> DataFrame:
    """The stage ``observations``: ``line_id`` and the typed columns of a path's accepted lines."""

    def parse() -> DataFrame:
        return parse_observation_lines(open_lines(run.spark, data_path), by_header)

    return Ingested(run.table("observations", parse, [STATUS])).accepted.select(
        "line_id", *OBSERVATION_COLUMNS
    )


def run_forecast_job(
    spark: SparkSession,
    data_path: str,
    output: str,
    settings: TabularSettings = DEFAULT_SETTINGS,
    by_header: bool = False,
) -> DataFrame:
    """The whole job, from landed CSV files to a saved model; returns the evaluation report.

    Args:
        data_path: headed CSV files, or a ``.parquet`` table of their lines.
        output: receives ``observations``, with the quarantine, and the outputs of ``tabular_classification``.
        by_header: find the columns by each file's header rather than by their place.
    """
    run = JobRun(
        spark,
        output,
        {
            "data": landed_files(spark, data_path),
            "by_header": by_header,
            **asdict(settings),
        },
    )
    observations = ingest_observations(run, data_path, by_header)
    report = tabular_classification(run, observations, rain_roles("line_id"), settings)
    run.complete()
    return report


def store_prepared(
    observations: DataFrame, path: str, settings: TabularSettings = DEFAULT_SETTINGS
) -> tuple[TablePreparationModel, DataFrame]:
    """Write the train and test rows, with the ``feature_names`` in the table's record."""
    preparation, prepared = prepare_table(
        drop_columns(observations, DATE_LOCATION_COLUMNS),
        rain_roles(),
        settings.sparse_threshold,
        settings.test_size,
        settings.split_seed,
    )
    return preparation, write_splits(
        repartition_small_scan(prepared, "obs_id"),
        path,
        feature_names=preparation.feature_names,
    )


def train_model(
    observations: DataFrame, output: str, settings: TabularSettings = DEFAULT_SETTINGS
) -> TabularModel:
    """Retrain without evaluating: write ``<output>/prepared``, fit on its train rows and save ``<output>/model``."""
    spark = observations.sparkSession
    preparation, _ = store_prepared(observations, f"{output}/prepared", settings)
    classifier = fit_pipeline(
        read_split(spark, f"{output}/prepared", "train"), "obs_id", settings.forest
    )
    model = TabularModel(preparation, classifier)
    save_model(spark, model, f"{output}/model")
    return model


def run_staged_training(
    spark: SparkSession,
    history_path: str,
    output: str,
    settings: TabularSettings = DEFAULT_SETTINGS,
    on_split_written: Callable[[str], None] = lambda split: None,
) -> dict[str, Version]:
    """Train on a Parquet history in six stages that each store their rows; returns each stage's output.

    Storing every step costs more than ``train_model``, but a stop loses one step at most and every
    intermediate table can be inspected. ``on_split_written`` is told when a split's rows are on disk.
    Models lie beside a stage's rows, under names with an underscore, which Parquet readers skip.
    """
    run = JobRun(
        spark,
        output,
        {"history": landed_files(spark, history_path), **asdict(settings)},
    )
    roles = rain_roles()
    stages: dict[str, Version] = {}

    def rows_of(stage: str) -> DataFrame:
        return read_version(spark, stages[stage])

    def preparation() -> TablePreparationModel:
        return TablePreparationModel.load(f"{stages['encode'].folder}/_preparation")

    def write_scores(model: PipelineModel, split: str, folder: str) -> Record:
        return write_parquet(
            model.transform(rows_of("split").where(col("split") == split)).drop(
                "features"
            ),
            folder,
        )

    def load(folder: str) -> Record:
        return write_parquet(
            repartition_small_scan(spark.read.parquet(history_path), roles.id_col),
            folder,
        )

    def prune(folder: str) -> Record:
        keep = [roles.id_col, roles.label]
        return write_parquet(
            drop_sparse_columns(rows_of("load"), settings.sparse_threshold, keep),
            folder,
        )

    def encode(folder: str) -> Record:
        pruned = rows_of("prune").drop(*DATE_LOCATION_COLUMNS)
        kept = roles.without(
            [name for name in roles.inputs if name not in pruned.columns]
        )
        fitted = TablePreparation(kept, settings.sparse_threshold).fit(pruned)
        record = write_parquet(fitted.encode(pruned), folder)
        fitted.save(f"{folder}/_preparation")
        return record

    def split(folder: str) -> Record:
        labelled = preparation().labelled_rows(rows_of("encode"))
        prepared = train_test_split(
            labelled, roles.id_col, settings.test_size, settings.split_seed
        )
        for name in ("train", "test"):
            prepared.where(col("split") == name).drop("split").write.parquet(
                f"{folder}/split={name}"
            )
            on_split_written(name)
        return {"schema": prepared.schema.jsonValue()}

    def train(folder: str) -> Record:
        classifier = fit_pipeline(
            rows_of("split").where(col("split") == "train"),
            roles.id_col,
            settings.forest,
        )
        record = write_scores(classifier, "train", folder)
        TabularModel(preparation(), classifier).save(f"{folder}/_model")
        return record

    def evaluate(folder: str) -> Record:
        return write_scores(
            TabularModel.load(f"{stages['train'].folder}/_model").classifier,
            "test",
            folder,
        )

    for write in (load, prune, encode, split, train, evaluate):
        stages[write.__name__] = run.stage(write.__name__, write)
    run.complete()
    return stages
