"""Skew-resistant joins using broadcasting and key salting."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from twofold.cluster import get_shuffle_partitions
from twofold.functions.columns import column

MAX_BROADCAST_BYTES = 64 << 20

_FIELD_BYTES = 16
_MIN_HOT_KEY_ROWS = 1000
_MAX_SALTS = 4096
_SALT_COL = "_salt"


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan a DataFrame to estimate whether it is small enough to broadcast. Nested values are sized as strings."""
    variable_field_bytes = [
        coalesce(octet_length(column(field.name).cast("string")), lit(0))
        for field in df.schema
        if isinstance(
            field.dataType, (StringType, BinaryType, StructType, ArrayType, MapType)
        )
    ]
    row_bytes = sum(variable_field_bytes, lit(_FIELD_BYTES * len(df.columns)))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits in ``max_bytes``, to avoid shuffling the other side of a join."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    id_col: str,
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join rows to a lookup table (e.g. lines to their file's header) while avoiding partition skew.

    Uses a broadcast join if the lookup table fits in ``max_bytes``, and ``salted_join`` otherwise.
    """
    if fits_broadcast(lookup_df, max_bytes):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, [id_col], how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of the ``salt_by`` columns to spread them across partitions.

    With ``n`` partitions, up to ``n`` of the most frequent keys are salted, and only their lookup rows are replicated.
    Any other key is rare or has less than one partition's share of the rows. ``how`` may be any join type that
    drops unmatched lookup rows.
    """
    spark = df.sparkSession
    n_partitions = min(get_shuffle_partitions(spark), _MAX_SALTS)
    frequent_keys_df = df.groupBy(*on).count().where(col("count") >= _MIN_HOT_KEY_ROWS)
    # Collect once so that both sides salt the same keys regardless of how ties are broken.
    hot_keys_table = (
        frequent_keys_df.orderBy(desc("count"))
        .limit(n_partitions)
        .select(*on)
        .toArrow()
    )
    if not len(hot_keys_table):
        return df.join(lookup_df, list(on), how)
    hot_keys_df = broadcast(
        spark.createDataFrame(hot_keys_table).withColumn(_SALT_COL, lit(n_partitions))
    )
    n_salts = coalesce(col(_SALT_COL), lit(1))
    salted_df = df.join(hot_keys_df, list(on), "left").withColumn(
        _SALT_COL, pmod(F.hash(*map(column, salt_by)), n_salts)
    )
    replicated_df = lookup_df.join(hot_keys_df, list(on), "left").withColumn(
        _SALT_COL, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*on, _SALT_COL], how).drop(_SALT_COL)


def join_groups(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two per-group results using null-safe equality, matching how ``groupBy`` treats null keys."""
    key_aliases = {name: f"_right_{i}" for i, name in enumerate(by)}
    join_condition = functools.reduce(
        operator.and_,
        (column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()),
    )
    return left_df.join(
        right_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())
