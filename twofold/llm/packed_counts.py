"""Aggregate counts by integer tuple when there are almost as many distinct tuples as words in the corpus.

Shuffling one row per tuple would take five times the space. Instead, each task pre-aggregates its tuples and sends
each shard one row containing that shard's tuples as compressed byte planes. Sharding on the hash of the whole tuple
avoids skew: a frequent word or context is spread across all shards, and a frequent tuple takes one entry per row.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twofold.llm.hash_arrays import assign_shards
from twofold.llm.hashing import is_run_start, hash_tuples, sort_hashes

Batches = Iterator[pa.RecordBatch]

MAX_FAN_OUT = 512

_PACKED_SCHEMA = "shard int, size int, width int, planes array<array<binary>>"
_PENDING_TUPLES = 1_500_000


@dataclass(frozen=True)
class Counts:
    """Unsigned integer columns: ``items`` form the tuple keys, and ``amounts`` hold the values to sum per key."""

    items: Sequence[np.ndarray]
    amounts: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.items[0])


def shuffle_partial_counts(
    source: DataFrame, tuples: Callable[[Batches], Iterable[Counts]], n_shards: int
) -> DataFrame:
    """Shuffle the partial counts extracted from ``source`` into one partition per shard, to be read by ``merge``.

    With a very large number of shards, per-shard rows would be nearly empty. The shuffle then runs in multiple
    stages, routing tuples to progressively narrower shard ranges.
    """
    span = 1
    while span * MAX_FAN_OUT < n_shards:
        span *= MAX_FAN_OUT
    while span:
        packed = source.mapInArrow(
            partial(_pack_counts, tuples, n_shards, span), _PACKED_SCHEMA
        )
        source = packed.repartitionById(max(n_shards, 1), F.col("shard"))
        tuples = _unpack_counts
        span = span // MAX_FAN_OUT
    return source


def merge(batches: Batches) -> Iterator[tuple[int, np.ndarray, Counts]]:
    """Yield the partition's shard id, sorted hashes and final sums, or nothing if the partition is empty."""
    for first_batch in islice(batches, 1):
        parts = []
        for pending in _batch_counts(_unpack_counts(chain([first_batch], batches))):
            hashes, sums = _sum_counts(parts + pending)
            parts = [sums]
        yield first_batch["shard"][0].as_py(), hashes, sums


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def _sum_counts(parts: Sequence[Counts]) -> tuple[np.ndarray, Counts]:
    items = [np.concatenate(chunks) for chunks in zip(*(part.items for part in parts))]
    hashes, order = sort_hashes(hash_tuples(items))
    run_starts = np.flatnonzero(is_run_start(hashes))
    run_ends = np.append(run_starts, len(hashes))[1:] - 1
    sums = []
    for chunks in zip(*(part.amounts for part in parts)):
        running_totals = np.cumsum(np.concatenate(chunks)[order], dtype=np.int64)
        sums.append(downcast_unsigned(np.diff(running_totals[run_ends], prepend=0)))
    unique_indices = order[run_starts]
    return hashes[run_starts], Counts(
        [values[unique_indices] for values in items], sums
    )


def _batch_counts(parts: Iterable[Counts]) -> Iterator[list[Counts]]:
    pending, n_pending = [], 0
    for part in parts:
        pending.append(part)
        n_pending += len(part)
        if n_pending >= _PENDING_TUPLES:
            yield pending
            pending, n_pending = [], 0
    if pending:
        yield pending


def _pack_counts(
    tuples: Callable[[Batches], Iterable[Counts]],
    n_shards: int,
    span: int,
    batches: Batches,
) -> Batches:
    """Pre-aggregate tuples in bounded batches, emitting one row per ``span`` shards in the task's shard range."""
    codec = pa.Codec("zstd", 1)
    partition_id = TaskContext.get().partitionId()
    parent_span = span * MAX_FAN_OUT
    for hashes, counts in map(_sum_counts, _batch_counts(tuples(batches))):
        shard_start = partition_id % n_shards // parent_span * parent_span
        shard_stop = min(shard_start + parent_span, n_shards)
        shards = np.append(np.arange(shard_start, shard_stop, span), shard_stop)
        offsets = np.searchsorted(assign_shards(hashes, n_shards), shards)
        planes = []
        for start, stop in pairwise(offsets):
            # Sort by the first key column so that delta encoding it produces small values.
            order = start + np.argsort(counts.items[0][start:stop])
            first_col, *other_cols = (
                values[order] for values in (*counts.items, *counts.amounts)
            )
            columns = np.diff(first_col, prepend=first_col.dtype.type(0)), *other_cols
            planes.append(
                [
                    [
                        codec.compress(plane, asbytes=True)
                        for plane in _split_byte_planes(col)
                    ]
                    for col in columns
                ]
            )
        yield pa.record_batch(
            {
                "shard": (shards[:-1] + partition_id % np.diff(shards)).astype(
                    np.int32
                ),
                "size": np.diff(offsets).astype(np.int32),
                "width": np.full(len(planes), len(counts.items), np.int32),
                "planes": pa.array(planes, pa.list_(pa.list_(pa.binary()))),
            }
        )


def _split_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Split integers into byte planes, least significant first, omitting high-order planes that are all zero."""
    return [
        (values >> shift).astype(np.uint8)
        for shift in range(0, int(values.max(initial=0)).bit_length(), 8)
    ]


def _unpack_counts(batches: Batches) -> Iterator[Counts]:
    codec = pa.Codec("zstd")
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        size, columns = row["size"], []
        for planes in row["planes"]:
            values = np.zeros(
                size, np.min_scalar_type(256 ** len(planes) - 1).newbyteorder("<")
            )
            for offset, plane in enumerate(planes):
                values.view(np.uint8)[offset :: values.itemsize] = np.frombuffer(
                    codec.decompress(plane, size), "B"
                )
            columns.append(
                values
                if columns
                else downcast_unsigned(np.cumsum(values, dtype=np.uint64))
            )
        yield Counts(columns[: row["width"]], columns[row["width"] :])
