"""Read-only lookup tables from 64-bit hashes to a few numeric values, written by Spark and memory-mapped by workers.

A table is range-partitioned into shards by hash. Each shard is one file with five arrays:

- ``keys``: the hashes in sorted order, stored in full or as their low 32 bits.
- ``starts``: the offset of each narrow hash range in ``keys``, so that a lookup scans about four keys.
- ``codes``: one byte per key, indexing its row of ``values``. Nearly all keys map to one of a few common rows.
- ``rare``: the positions of the remaining keys. Their rows follow the common rows, in the same order.
- ``values``: the value rows. Row 0 is all zeros and is returned for missing hashes.

Tables never pass through the driver, and workers on the same machine share one copy of the pages they access.
"""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twofold.llm.hashing import factorize, hash_tuples
from twofold.llm.ragged import lengths_to_offsets
from twofold.llm.staging import freeing_shuffles
from twofold.sources.files import Files

SHARD_SCHEMA = "table int, shard int, content binary"

_KEYS_PER_RANGE = 4
_RARE = 255
# Limit per table, because the operating system caps the number of memory mappings per process.
_MAX_MAPPED_SHARDS = 8192


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard index of each hash. The index is non-decreasing in the hash value."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def serialize_shard(
    table: int,
    shard: int,
    n_shards: int,
    hashes: np.ndarray,
    columns: Sequence[np.ndarray],
    key_type: type,
) -> pa.RecordBatch:
    """Serialize a shard's sorted, distinct hashes and their values into a single row.

    With ``np.uint32`` as ``key_type``, a key's high bits are implied by its position. Lookups of missing hashes then
    have a false positive rate of about one in a billion.
    """
    n_ranges = len(hashes) // _KEYS_PER_RANGE + 1
    first_indices, value_ids = factorize(hash_tuples(columns))
    common_ids = np.argsort(-np.bincount(value_ids), kind="stable")[: _RARE - 1]
    code_by_value_id = np.full(len(first_indices), _RARE, np.uint8)
    code_by_value_id[common_ids] = 1 + np.arange(len(common_ids))
    codes = code_by_value_id[value_ids]
    rare_positions = np.flatnonzero(codes == _RARE)
    values = np.stack(
        [
            np.insert(
                column[np.append(first_indices[common_ids], rare_positions)], 0, 0
            )
            for column in columns
        ],
        axis=1,
    )
    arrays = {
        "keys": hashes.astype(key_type),
        "starts": lengths_to_offsets(
            np.bincount(_assign_ranges(hashes, n_shards, n_ranges), minlength=n_ranges)
        ).astype(np.uint32),
        "codes": codes,
        "rare": rare_positions.astype(np.uint32),
        "values": values.ravel(),
    }
    batch = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    partition_cols = {
        "table": pa.array([table], pa.int32()),
        "shard": pa.array([shard], pa.int32()),
    }
    return pa.record_batch(
        {**partition_cols, "content": pa.array([sink.getvalue().to_pybytes()])}
    )


def write_shards(shards_df: DataFrame, folder: str) -> None:
    """Write each shard row to its own file.

    The text writer preserves the raw bytes, and Spark's commit protocol makes task retries safe.
    """
    text_df = shards_df.withColumn("content", col("content").cast("string"))
    with freeing_shuffles(shards_df.sparkSession):
        text_df.write.partitionBy("table", "shard").text(folder, compression="none")


@dataclass(frozen=True)
class WorkerFolder:
    """A shard folder that workers access by its mounted path or by name through ``SparkFiles``."""

    path: str
    mounted: bool

    @classmethod
    def share(
        cls, spark: SparkSession, folder: str, copy: bool = False
    ) -> "WorkerFolder":
        """Use a mounted folder in place, or distribute the folder to executors if it is unmounted or ``copy`` is set."""
        mounted_path = Files(spark).mounted_path(folder)
        if mounted_path and not copy:
            return cls(mounted_path, mounted=True)
        spark.sparkContext.addFile(Files(spark).qualified(folder), recursive=True)
        return cls(posixpath.basename(folder), mounted=False)

    def shard_file(self, table: int, shard: int) -> str:
        folder = Path(
            self.path if self.mounted else SparkFiles.get(self.path),
            f"table={table}",
            f"shard={shard}",
        )
        files = list(folder.glob("part-*"))
        if len(files) != 1:
            raise FileNotFoundError(
                f"{folder} should hold one shard; is it shared with every executor?"
            )
        return str(files[0])


class MemoryMappedTable:
    """A task-local reader for a table with ``width`` values per hash. Shards are memory-mapped on first access."""

    def __init__(self, folder: WorkerFolder, table: int, n_shards: int, width: int):
        self._folder = folder
        self._table = table
        self._n_shards = n_shards
        self._width = width
        self._mapped: dict[int, tuple[np.ndarray, ...]] = {}

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value row for each hash, or zeros if the hash is missing."""
        first_indices, inverse = factorize(hashes)
        return self.lookup_sorted(hashes[first_indices]).take(inverse, axis=0)

    def lookup_sorted(self, hashes: np.ndarray) -> np.ndarray:
        """Like ``lookup``, but for sorted hashes, so that each shard file is read sequentially."""
        result = np.zeros((len(hashes), self._width), np.int64)
        shard_offsets = np.searchsorted(
            assign_shards(hashes, self._n_shards), np.arange(self._n_shards + 1)
        )
        for shard in np.flatnonzero(np.diff(shard_offsets)).tolist():
            shard_slice = slice(shard_offsets[shard], shard_offsets[shard + 1])
            result[shard_slice] = self._search(shard, hashes[shard_slice])
        return result

    def tally(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's value rows and the number of keys that map to each."""
        _, _, codes, _, values = self._arrays(shard)
        n_keys = np.bincount(codes, minlength=len(values))
        n_keys[_RARE:] = 1
        return values.astype(np.int64), n_keys

    def _search(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        keys, starts, codes, rare_positions, values = self._arrays(shard)
        ranges = _assign_ranges(hashes, self._n_shards, len(starts) - 1)
        positions = starts[ranges].astype(np.int64)
        stops = starts[1:][ranges]
        query_keys = hashes.astype(keys.dtype)
        pending = np.flatnonzero(positions < stops)
        while len(pending):
            probe_positions = positions[pending]
            is_mismatch = keys[probe_positions] != query_keys[pending]
            probe_positions += is_mismatch
            positions[pending] = probe_positions
            pending = pending[
                np.flatnonzero(is_mismatch & (probe_positions < stops[pending]))
            ]
        matches = np.flatnonzero(positions < stops)
        row_indices = np.zeros(len(hashes), np.int64)
        row_indices[matches] = codes[positions[matches]]
        rare_matches = np.flatnonzero(row_indices == _RARE)
        row_indices[rare_matches] += np.searchsorted(
            rare_positions, positions[rare_matches].astype(rare_positions.dtype)
        )
        return values.take(row_indices, axis=0)

    def _arrays(self, shard: int) -> tuple[np.ndarray, ...]:
        if shard not in self._mapped:
            if len(self._mapped) == _MAX_MAPPED_SHARDS:
                self._mapped.popitem()
            with pa.memory_map(self._folder.shard_file(self._table, shard)) as file:
                batch = pa.ipc.open_stream(file).read_next_batch()
            *arrays, values = (column.values.to_numpy() for column in batch.columns)
            self._mapped[shard] = *arrays, values.reshape(-1, self._width)
        return self._mapped[shard]


def _assign_ranges(hashes: np.ndarray, n_shards: int, n_ranges: int) -> np.ndarray:
    """Assign each hash to one of ``n_ranges`` equal-width ranges within its shard."""
    offset_in_shard = (hashes >> 32) * n_shards & 0xFFFFFFFF
    return (offset_in_shard * n_ranges >> 32).view(np.int64)
