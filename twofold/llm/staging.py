"""Staging of intermediate tables for operators that run many large shuffles in sequence."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from twofold.sources.workspace import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, label)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
