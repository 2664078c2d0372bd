"""Default storage for job tables when the caller does not specify an output directory."""

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from typing import TypeVar

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

Rows = TypeVar("Rows", DataFrame, RDD)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for one job run, under the checkpoint directory shared by all executors."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    path = new_workspace_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(dataset: Rows) -> Rows:
    """Checkpoint iterative state. Unlike ``materialize``, this lets Spark's cleaner remove stale copies.

    An RDD is checkpointed in place, so RDDs already derived from it also read from the checkpoint.
    """
    spark = SparkSession.active() if isinstance(dataset, RDD) else dataset.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))
    if not isinstance(dataset, RDD):
        return dataset.checkpoint()
    dataset.checkpoint()
    dataset.count()
    return dataset


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A session on one machine may leave it unset. It then gets a temporary folder, which lasts as long
    as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@functools.cache
def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="twofold-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
