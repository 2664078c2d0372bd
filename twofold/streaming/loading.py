"""Streaming ingestion of weather observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twofold.cluster import create_local_dataframe
from twofold.jobs.rain import parse_observation_lines
from twofold.operators.cleaning import nans_to_nulls
from twofold.operators.versions import get_latest_versions
from twofold.sources.catalog import SCHEMAS, VERSION_ORDER
from twofold.sources.ingest import STATUS, Ingested
from twofold.streaming.sinks import start_append_sink, start_upsert_sink
from twofold.streaming.upsert import UpsertTable


def start_csv_ingest(lines: DataFrame, progress: str, path: str) -> StreamingQuery:
    """Parse weather CSV lines and append them to the typed table or quarantine, in one commit per micro-batch."""
    return start_append_sink(parse_observation_lines(lines), path, progress, [STATUS])


def read_ingested(spark: SparkSession, path: str) -> Ingested:
    """Read the rows that ``start_csv_ingest`` has committed at ``path``. The result may be empty."""
    schema = parse_observation_lines(
        create_local_dataframe(spark, [], SCHEMAS["weather_csv_lines"])
    ).schema
    return Ingested(spark.read.schema(schema).parquet(path))


def observation_table(path: str) -> UpsertTable:
    """Return an upsert table keyed by ``obs_id``, in which an older delivery never replaces a newer one."""
    return UpsertTable(path, ["obs_id"], VERSION_ORDER)


def start_feed_upsert(
    deliveries: DataFrame, progress: str, path: str
) -> StreamingQuery:
    """Upsert into the ``observation_table`` at ``path``, handling duplicate, late and out-of-order deliveries."""
    table = observation_table(path)

    def deduplicate_and_clean(batch_df: DataFrame) -> DataFrame:
        return nans_to_nulls(get_latest_versions(batch_df, table.key, table.order))

    return start_upsert_sink(deliveries, table, progress, deduplicate_and_clean)
