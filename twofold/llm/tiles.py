"""Exact pairwise comparisons within groups of any size, split across tasks without materializing pairs as rows.

Some rows of a group are *probes*, which must be compared with every row in the group; the rest need not be compared
with each other. Probes and members are each hash-partitioned into slices, and a *tile* pairs one slice of each. A small
group is a single tile. Each task compares the rows of its tiles in memory and emits only the results.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from twofold.llm.hashing import is_run_start
from twofold.llm.ragged import Ragged
from twofold.llm.staging import staged
from twofold.llm.text import block_ranges, with_memory_release

TILE_ROWS = 1024

_SLICE_COLUMNS = ("probe_slice", "member_slice")
_PAIRS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class TileBatch:
    """A batch of complete tiles. ``probes`` and ``members`` hold each tile's indices into ``rows``."""

    rows: pa.RecordBatch
    probes: Ragged
    members: Ragged

    def numbers(self, col_name: str) -> np.ndarray:
        return self.rows[col_name].to_numpy(zero_copy_only=False)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile's (probe, member) row index pairs in size-limited batches, excluding self-pairs."""
        tile_indices = self.probes.owners()
        for block in block_ranges(self.members.lengths[tile_indices], _PAIRS_PER_BATCH):
            members = self.members.take(tile_indices[block])
            probes = np.repeat(self.probes.values[block], members.lengths)
            is_distinct = probes != members.values
            yield probes[is_distinct], members.values[is_distinct]


def assign_tiles(
    df: DataFrame, group_cols: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Replicate rows with an ``id`` and a boolean ``probe`` to their tiles, dropping groups with nothing to compare.

    Each probe is paired with each row of its group in exactly one tile, so two probes are paired twice, once per role.
    """
    group_sizes = df.groupBy(*group_cols).agg(
        count_if("probe").alias("n_probes"), count("*").alias("n_members")
    )
    candidate_groups = staged(
        group_sizes.where((col("n_probes") > 0) & (col("n_members") > 1)), "group-sizes"
    )
    n_probe_slices, n_member_slices = (
        ceil(col(n) / tile_rows).cast("int") for n in ("n_probes", "n_members")
    )
    probe_slice, member_slice = (
        pmod(F.hash("id"), n) for n in (n_probe_slices, n_member_slices)
    )

    replicated_df = df.join(candidate_groups, list(group_cols)).withColumn(
        "probe_slice", explode(sequence(lit(0), n_probe_slices - 1))
    )
    flagged_df = replicated_df.withColumn(
        "probing", col("probe") & (col("probe_slice") == probe_slice)
    )
    target_slices = when(
        col("probing"), sequence(lit(0), n_member_slices - 1)
    ).otherwise(array(member_slice))
    tiled_df = flagged_df.withColumn("member_slice", explode(target_slices))
    return tiled_df.withColumn("member", col("member_slice") == member_slice).drop(
        "n_probes", "n_members"
    )


def map_tiles(
    tiled_df: DataFrame,
    group_cols: Sequence[str],
    compare: Callable[[TileBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition the output of ``assign_tiles`` by tile and apply ``compare`` to batches of complete tiles."""
    key_cols = [*group_cols, *_SLICE_COLUMNS]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, tile_offsets in _iter_complete_tiles(batches, key_cols):
            indices = Ragged(np.arange(len(rows)), tile_offsets)
            role_indices = (
                indices.where(rows[role].to_numpy(zero_copy_only=False))
                for role in ("probing", "member")
            )
            yield from compare(TileBatch(rows, *role_indices))

    return (
        tiled_df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, "id")
        .mapInArrow(with_memory_release(process_partition), schema)
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], key_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield complete tiles and their offsets. Each batch's last tile is buffered, as it may continue in the next."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(
            reduce(
                np.logical_or,
                (is_run_start(rows[name].to_numpy(False)) for name in key_cols),
            )
        )
        pending = [rows.slice(starts[-1])]
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts
    for rows in pending:
        yield rows, np.array([0, len(rows)])
