"""Replay a stored table through a streaming job, to backfill data or test checkpoint recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import StreamingQuery

from twofold.sources.files import Files

# Starts a query, given a streaming DataFrame and a checkpoint location.
StreamingJob = Callable[[DataFrame, str], StreamingQuery]

_BATCH_COLUMN = "wave"


def replay(
    df: DataFrame, job: StreamingJob, work_dir: str, num_batches: int = 3
) -> None:
    """Randomly split all rows, unchanged, into batches of files and feed them to the job one batch at a time.

    Halfway through, the job is stopped and restarted from its checkpoint.
    """
    spark = df.sparkSession
    files = Files(df.sparkSession)
    staging_dir = f"{work_dir}/staging"
    landing_dir = f"{work_dir}/landing"
    df.withColumn(_BATCH_COLUMN, floor(rand(0) * num_batches)).write.partitionBy(
        _BATCH_COLUMN
    ).parquet(staging_dir)
    files.make_folder(landing_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        landing_dir, recursiveFileLookup=True
    )

    def land_batch(batch_id: int) -> None:
        staged_path = f"{staging_dir}/{_BATCH_COLUMN}={batch_id}"
        if not files.exists(staged_path):
            df.limit(0).write.parquet(staged_path)
        files.rename(staged_path, f"{landing_dir}/{batch_id}")

    midpoint = (num_batches + 1) // 2
    for batch_ids in (range(midpoint), range(midpoint, num_batches)):
        query = job(stream_df, f"{work_dir}/progress")
        try:
            for batch_id in batch_ids:
                land_batch(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
