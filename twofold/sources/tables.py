"""Versioned outputs that are replaced atomically.

Spark's ``overwrite`` mode deletes a table before writing the new one, so an interrupted job loses
both, and a table cannot be rebuilt from itself. Instead, each write goes to a new version directory::

    <path>/v000001/part-*.parquet
    <path>/v000001/_finished.json

The commit record is written last, and readers use the highest version that has one. Older versions
are never removed automatically.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from twofold.sources.files import Files

Record = Mapping[str, Any]

_COMMIT_RECORD_FILE = "_finished.json"
_VERSION_PATTERN = re.compile(r"v(\d+)")
_SPLIT_PARTITION_COLUMN = "split_folder"


@dataclass(frozen=True)
class Version:
    """A committed version of an output, with its commit record."""

    number: int
    folder: str
    record: Record


def publish_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], Record | None]
) -> Version:
    """Call ``write_fn`` on a new version directory, then commit the version with the record it returns."""
    files = Files(spark)
    version_number = max(_list_version_numbers(files, path), default=0) + 1
    version_dir = _version_path(path, version_number)
    record = write_fn(version_dir) or {}
    files.write_json(f"{version_dir}/{_COMMIT_RECORD_FILE}", record)
    return Version(version_number, version_dir, record)


def find_latest_version(spark: SparkSession, path: str) -> Version | None:
    """Return the latest committed version at ``path``, or None if there is none."""
    files = Files(spark)
    for version_number in sorted(_list_version_numbers(files, path), reverse=True):
        if files.exists(f"{_version_path(path, version_number)}/{_COMMIT_RECORD_FILE}"):
            return get_version(spark, path, version_number)
    return None


def get_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest committed version at ``path``, or raise ``FileNotFoundError``."""
    version = find_latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished output at {path}")
    return version


def get_version(spark: SparkSession, path: str, version_number: int) -> Version:
    """Return the committed version with the given number."""
    version_dir = _version_path(path, version_number)
    return Version(
        version_number,
        version_dir,
        Files(spark).read_json(f"{version_dir}/{_COMMIT_RECORD_FILE}"),
    )


def write_parquet(
    df: DataFrame, version_dir: str, partition_by: Sequence[str] = ()
) -> Record:
    """Write ``df`` as Parquet and return a commit record with its schema, so an empty table stays readable."""
    df.write.partitionBy(*partition_by).parquet(version_dir)
    return {"schema": df.schema.jsonValue()}


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read a version written by ``write_parquet``."""
    return spark.read.schema(StructType.fromJson(version.record["schema"])).parquet(
        version.folder
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: Any
) -> DataFrame:
    """Atomically replace the table at ``path`` and read it back. ``metadata`` is added to the commit record."""
    version = publish_version(
        df.sparkSession,
        path,
        lambda version_dir: {
            **write_parquet(df, version_dir, partition_by),
            **metadata,
        },
    )
    return read_version(df.sparkSession, version)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by ``write_table`` or ``write_splits``."""
    return read_version(spark, get_current_version(spark, path)).drop(
        _SPLIT_PARTITION_COLUMN
    )


def write_splits(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **metadata: Any
) -> DataFrame:
    """Like ``write_table``, but also partition by ``split`` so each split can be read on its own."""
    split_df = df.withColumn(
        _SPLIT_PARTITION_COLUMN, _split_partition_value(col("split"))
    )
    return write_table(
        split_df, path, [*partition_by, _SPLIT_PARTITION_COLUMN], **metadata
    ).drop(_SPLIT_PARTITION_COLUMN)


def read_split(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read one split of a table written by ``write_splits``, pruning the other partitions."""
    split_filter = (
        col(_SPLIT_PARTITION_COLUMN) == _split_partition_value(lit(split))
    ) & (col("split") == split)
    return (
        read_version(spark, get_current_version(spark, path))
        .where(split_filter)
        .drop(_SPLIT_PARTITION_COLUMN)
    )


def _split_partition_value(split: Column) -> Column:
    """Return a split's partition value. Names that are not path-safe (e.g. empty or too long) map to ``other``."""
    return when(split.rlike(r"\A[a-z][a-z0-9_]{0,31}\z"), split).otherwise("other")


def _list_version_numbers(files: Files, path: str) -> list[int]:
    return [
        int(match[1])
        for match in map(_VERSION_PATTERN.fullmatch, files.names(path))
        if match
    ]


def _version_path(path: str, version_number: int) -> str:
    return f"{path}/v{version_number:06d}"
