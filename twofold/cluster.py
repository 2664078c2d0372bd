"""Spark session setup and helpers for parallelism, caching and model broadcasting."""

import gc
import pickle
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twofold.limits import MODEL_SIZE_LIMIT

T = TypeVar("T")

_MAX_SALT_BUCKETS = 1000
_MAX_CACHED_BYTES = 16 << 20
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Fine-tuning checkpoints its state many times per epoch and only needs the latest checkpoint.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column dominates the time to build wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Single-entry model cache, reused across tasks in the same Python worker.
_model_cache: dict[str, Any] = {}


def build_session(
    app_name: str = "twofold", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and resource config come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def task_slots(spark: SparkSession) -> int:
    """Return the default parallelism, used as the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the target partition count for a large shuffle, with at least one partition per task slot."""
    return max(task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))


def aggregation_salt(spark: SparkSession) -> Column:
    """Return a salt column to use as an extra grouping key for aggregates with large state, such as sketches.

    Pre-aggregating by salt prevents a single task from receiving a sketch from every input partition.
    """
    return spark_partition_id() % min(get_shuffle_partitions(spark), _MAX_SALT_BUCKETS)


def repartition_small_scan(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition a small file scan across all task slots ahead of CPU-heavy work.

    A scan with enough partitions to fill most slots, as with any large table, is returned without a shuffle.
    """
    n_slots = task_slots(df.sparkSession)
    return (
        df
        if df.select(id_col).rdd.getNumPartitions() > n_slots / 2
        else df.repartition(n_slots, id_col)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for an iterative fit and unpersist it on exit.

    Lineage is preserved, so lost blocks can be recomputed.
    """
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. one row per epoch) via Arrow, so reading it needs no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent sequences of Spark jobs concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class BroadcastModel(Generic[T]):
    """A model that is broadcast once to each executor after its serialized size is validated.

    Use it only for objects whose size depends on the model, never for data that grows with the row count.
    As a context manager, it destroys the broadcast on exit. ``max_bytes`` applies in addition to the session limit.
    """

    def __init__(self, spark: SparkSession, model: T, max_bytes: int | None = None):
        payload = cloudpickle.dumps(model)
        if max_bytes is not None and len(payload) > max_bytes:
            raise ValueError(
                f"a model of {len(payload):,} bytes exceeds the limit of {max_bytes:,}"
            )
        MODEL_SIZE_LIMIT.check(spark, len(payload), "a model that every task loads")
        self._payload = spark.sparkContext.broadcast(payload)
        self._key = uuid.uuid4().hex if len(payload) <= _MAX_CACHED_BYTES else None

    def load(self) -> T:
        """Deserialize a new copy of the model. Call once per task."""
        return pickle.loads(self._payload.value)

    def reuse(self) -> T:
        """Like ``load``, but cache the most recently used small model in each worker process.

        Intended for many short tasks, which must not mutate the model.
        """
        if self._key is None:
            return self.load()
        if self._key not in _model_cache:
            _model_cache.clear()
            _model_cache[self._key] = self.load()
            # Workers run GC after every task, which is slow unless objects from loaded libraries are frozen.
            if not gc.get_freeze_count():
                gc.collect()
                gc.freeze()
        return _model_cache[self._key]

    def __enter__(self) -> "Shipped[T]":
        return self

    def __exit__(self, *_: object) -> None:
        self._payload.destroy()
