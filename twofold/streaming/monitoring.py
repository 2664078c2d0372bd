"""Streaming data-quality and model-quality metrics. Spark's state store holds the running aggregates."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, when
from pyspark.sql.streaming import StreamingQuery

from twofold.functions.missing import nan_to_null
from twofold.operators.metrics import classification_report
from twofold.operators.profiling import build_missing_report
from twofold.operators.scaling import compute_scaler_statistics
from twofold.operators.versions import deduplicate_within_batches
from twofold.sources.catalog import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from twofold.streaming.sinks import start_overwrite_sink, start_upsert_sink
from twofold.streaming.upsert import UpsertTable

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Every micro-batch commits every state partition, so use few partitions when the state is only a few rows per day.
SMALL_STATE_PARTITIONS = 4


def daily_missing_table(path: str) -> UpsertTable:
    """Return the output table of ``start_daily_missing_report``."""
    return UpsertTable(path, ["issue_day", "column_name"])


def start_daily_missing_report(
    deliveries: DataFrame, progress: str, path: str
) -> StreamingQuery:
    """Report missing values per issue day and column.

    Deliveries are deduplicated no matter how late they are resent, so the state retains every delivery ID.
    State is stored in RocksDB rather than on the heap, unless the session configures a state store provider.
    Values are reduced to presence flags before any shuffle.
    """
    presence_flags = [
        when(nan_to_null(field).isNotNull(), True).alias(field.name)
        for field in OBSERVATION_SCHEMA
    ]
    presence_df = deliveries.select(
        "delivery_id", to_date("issued_at").alias("issue_day"), *presence_flags
    )
    deduplicated_df = deduplicate_within_batches(
        presence_df, "delivery_id"
    ).dropDuplicates(["delivery_id"])
    report_df = build_missing_report(
        deduplicated_df, OBSERVATION_COLUMNS, ["issue_day"]
    )
    spark = deliveries.sparkSession
    with _temporary_conf(
        spark,
        _STATE_STORE_SETTING,
        spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_STATE_STORE),
    ):
        return start_upsert_sink(report_df, daily_missing_table(path), progress)


def daily_metrics_table(path: str) -> UpsertTable:
    """Return the output table of ``start_daily_score_metrics``."""
    return UpsertTable(path, ["model_name", "split", "score_day"])


def start_daily_score_metrics(
    scores: DataFrame,
    progress: str,
    path: str,
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Report each model's daily metrics. A micro-batch writes only the days that it changed."""
    table = daily_metrics_table(path)
    dated_scores_df = scores.withColumn("score_day", to_date("scored_at"))
    with _temporary_conf(
        scores.sparkSession, _STATE_PARTITIONS_SETTING, state_partitions
    ):
        return start_upsert_sink(
            classification_report(dated_scores_df, "label", "score", table.key),
            table,
            progress,
        )


def start_scaler_statistics(
    rows: DataFrame,
    progress: str,
    path: str,
    cols: Sequence[str],
    state_partitions: int = SMALL_STATE_PARTITIONS,
) -> StreamingQuery:
    """Update scaler statistics incrementally by merging each micro-batch's moments into the running aggregate."""
    with _temporary_conf(
        rows.sparkSession, _STATE_PARTITIONS_SETTING, state_partitions
    ):
        return start_overwrite_sink(
            compute_scaler_statistics(rows, cols), path, progress
        )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config. A query started in the block copies the config and keeps the value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
