"""Append, upsert and overwrite sinks for streaming queries. All are safe to restart."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from twofold.sources.tables import write_table
from twofold.streaming.upsert import UpsertTable


def start_append_sink(
    df: DataFrame, path: str, checkpoint_dir: str, partition_by: Sequence[str] = ()
) -> StreamingQuery:
    """Append each row exactly once. Read from the root ``path``, whose metadata log lists the committed files."""
    return df.writeStream.start(
        path,
        "parquet",
        partitionBy=list(partition_by),
        checkpointLocation=checkpoint_dir,
    )


def start_upsert_sink(
    df: DataFrame,
    table: UpsertTable,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda x: x,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch's new or changed rows and upsert the result."""
    writer = df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(transform(batch_df))
    )
    return writer.start(outputMode="update", checkpointLocation=checkpoint_dir)


def start_overwrite_sink(
    aggregate_df: DataFrame, path: str, checkpoint_dir: str
) -> StreamingQuery:
    """Overwrite the table with the complete result of a small aggregation after each micro-batch."""
    writer = aggregate_df.writeStream.foreachBatch(
        lambda batch_df, _: write_table(batch_df, path)
    )
    return writer.start(outputMode="complete", checkpointLocation=checkpoint_dir)
