"""Deduplicate versioned rows to the latest version per key, and upsert them into a table."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from twofold.functions.columns import column
from twofold.operators.joins import broadcast_if_small


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_cols``.

    Uses an aggregate rather than a window, so partial aggregation reduces a hot key to one row per task
    before the shuffle.
    """
    values = struct(*[column(name) for name in df.columns if name not in key_cols])
    return (
        df.groupBy(*key_cols)
        .agg(max_by(values, struct(*order_cols)).alias("_latest"))
        .select(*key_cols, "_latest.*")
    )


def deduplicate_within_batches(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per id within each Arrow batch, without a shuffle. Rows sharing an id must be exact duplicates.

    Streaming ``dropDuplicates`` has no map-side deduplication, so every duplicate of a row would be shuffled
    to the same task. This step limits that to one row per id per batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[id_col].unique(), batch[id_col]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def upsert_rows(target: DataFrame, changes: DataFrame, id_col: str) -> DataFrame:
    """Upsert ``changes`` into ``target`` on ``id_col``. Both DataFrames must have one row per id.

    Adds an ``outcome`` column of ``kept``, ``updated`` or ``inserted``. The target is not shuffled as long
    as the set of changed ids is small enough to broadcast.
    """
    changed_ids = broadcast_if_small(changes.select(id_col))
    unchanged = target.join(changed_ids, id_col, "left_anti").withColumn(
        "outcome", lit("kept")
    )
    updated_ids = target.join(changed_ids, id_col, "left_semi").select(
        id_col, lit("updated").alias("outcome")
    )
    upserted = changes.join(updated_ids, id_col, "left").na.fill(
        {"outcome": "inserted"}
    )
    return unchanged.unionByName(upserted.select(*map(column, unchanged.columns)))
