"""Ingest and validate raw files from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from twofold.cluster import repartition_small_scan
from twofold.jobs.rain import parse_observation_lines
from twofold.sources.catalog import OBSERVATION_COLUMNS, load_table
from twofold.sources.csv_files import infer_csv_schema
from twofold.sources.ingest import STATUS, Ingested, with_status
from twofold.sources.labelled_text import parse_labelled_lines
from twofold.sources.tables import write_splits, write_table
from twofold.sources.workspace import new_workspace_path


def weather_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather CSV files into a typed table, quarantining malformed lines."""
    parsed = parse_observation_lines(_load_lines(spark, data_dir, "weather_csv_lines"))
    ingested = Ingested(
        write_table(parsed, new_workspace_path(spark, "observations"), [STATUS])
    )
    return ingested.accepted.select("line_id", *OBSERVATION_COLUMNS)


def weather_csv_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather CSV lines that ingestion would reject, with the rejection reason."""
    parsed = parse_observation_lines(_load_lines(spark, data_dir, "weather_csv_lines"))
    return Ingested(parsed).quarantine.drop("line")


def weather_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each weather CSV file to expose schema drift between files."""
    return infer_csv_schema(_load_lines(spark, data_dir, "weather_csv_lines"))


def sentence_tsv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the train and validation files into one table of labelled sentences, quarantining invalid lines."""
    parsed = parse_labelled_lines(_load_lines(spark, data_dir, "sentence_tsv_lines"))
    ingested = Ingested(
        write_splits(
            with_status(parsed), new_workspace_path(spark, "sentences"), [STATUS]
        )
    )
    return ingested.accepted.select("line_id", "split", "sentence", "label")


def _load_lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return repartition_small_scan(load_table(spark, data_dir, table_name), "line_id")
