"""Exact ranks and running sums over groups of any size.

``Window.partitionBy(group).orderBy(key)`` sends a whole group to one task. This module range-partitions
the sort key first, which splits every group into *slices*. Row-level windows run only within a slice.
Values needed from the rest of the group come from a summary with one row per slice.

A row's range is a pure function of its key, so range assignment is deterministic across task retries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    coalesce,
    col,
    first,
    get,
    lead,
    lit,
    min_by,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from twofold.cluster import get_shuffle_partitions
from twofold.functions.columns import array_literal, column
from twofold.operators.joins import join_groups

RANGES_PER_TASK = 8
SLICE_COL = "_slice"

_RANGE_COL = "_range"


@dataclass(frozen=True)
class SortKey:
    """A row ordering. ``add_ranges`` adds a range id that is non-decreasing in that ordering."""

    columns: Sequence[Column]
    add_ranges: Callable[[DataFrame], DataFrame]


def build_value_sort_key(
    df: DataFrame, order_col: str, descending: bool = False, min_range_size: int = 1
) -> SortKey:
    """Build a sort key on a column, nulls first, whose ranges hold similar numbers of distinct values.

    Range boundaries are sampled in one single-column pass over ``df``: each of a fixed number of hash buckets
    keeps the value with the smallest hash, so sampling is independent of value frequency. Boundaries are
    then downsampled so that a range holds about ``min_range_size`` distinct values or more.
    """
    value = column(order_col)
    value_hash = xxhash64(value)
    buckets = (
        df.select(value)
        .na.drop()
        .groupBy(pmod(value_hash, lit(_get_range_count(df.sparkSession))))
    )
    # The minimum of m hashes lies at about 1 / m of the hash space, which gives an estimate of a bucket's cardinality.
    samples = buckets.agg(
        min_by(value, value_hash).alias("border"),
        (F.min(value_hash) / 2.0**64 + 0.5).alias("lowest"),
    ).collect()
    buckets_per_range = max(
        round(min_range_size * fmean([row.lowest for row in samples] or [0])), 1
    )
    boundaries = sorted(row.border for row in samples)[
        buckets_per_range - 1 :: buckets_per_range
    ]

    def add_ranges(input_df: DataFrame) -> DataFrame:
        bucketed_df = bucketize(input_df, order_col, boundaries, _RANGE_COL)
        return (
            bucketed_df.withColumn(_RANGE_COL, -col(_RANGE_COL))
            if descending
            else bucketed_df
        )

    return SortKey([value.desc_nulls_first() if descending else value], add_ranges)


def build_hash_sort_key(
    spark: SparkSession, row_hash: Column, tie_breaker: str
) -> SortKey:
    """Build a sort key on a uniform 64-bit hash. Its leading bits give balanced ranges, so no sampling pass is needed."""
    leading_bits = shiftright(row_hash, 64 - _get_range_count(spark).bit_length())
    return SortKey(
        [row_hash, column(tie_breaker)],
        lambda df: df.withColumn(_RANGE_COL, leading_bits),
    )


def bucketize(
    df: DataFrame, input_col: str, boundaries: Sequence, output_col: str
) -> DataFrame:
    """Add a bucket index by binary search: the number of distinct, finite boundaries <= the value. Nulls stay null."""
    data_type = df.schema[input_col].dataType
    value = column(input_col)
    if isinstance(data_type, NumericType):
        # Adding 0.0 normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
        inner_splits = sorted(
            {
                float(boundary) + 0.0
                for boundary in boundaries
                if math.isfinite(boundary)
            }
        )
        if not inner_splits:
            return df.withColumn(output_col, when(value.isNotNull(), 0))
        bucketizer = Bucketizer(
            splits=[-math.inf, *inner_splits, math.inf],
            inputCol="_number",
            outputCol=output_col,
        )
        bucketed_df = bucketizer.setHandleInvalid("keep").transform(
            df.withColumn("_number", value + 0.0)
        )
        return bucketed_df.withColumn(output_col, col(output_col).cast("int")).drop(
            "_number"
        )

    boundary_array = array_literal(sorted(set(boundaries)), data_type.simpleString())
    strides = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))], "int"
    )

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return df.withColumn(
        output_col, when(value.isNotNull(), aggregate(strides, lit(0), advance_search))
    )


class Slices:
    """A DataFrame with each ``by`` group range-partitioned into slices on ``key``, which must be unique within a group."""

    def __init__(self, df: DataFrame, key: SortKey, by: Sequence[str] = ()):
        group_cols = [column(name) for name in by]
        # Use one struct as both join key and window partition key: it is null-safe and lets them share a shuffle.
        self.rows = (
            key.add_ranges(df)
            .withColumn(SLICE_COL, struct(*group_cols, _RANGE_COL))
            .drop(_RANGE_COL)
        )
        self._by = by
        self._inside = Window.partitionBy(SLICE_COL).orderBy(*key.columns)
        self._across = Window.partitionBy(*group_cols).orderBy(_RANGE_COL)

    def sum_so_far(self, measure: str | Column) -> Column:
        """Return the running sum within a slice, including the current row. Apply it to the sliced rows."""
        return F.sum(measure).over(
            self._inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summarize(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one summary row per slice, restoring the group columns."""
        return df.groupBy(SLICE_COL).agg(*aggregates).select("*", f"{SLICE_COL}.*")

    def sum_before(self, subtotal_col: str) -> Column:
        """Return the sum over the group's preceding slices. Apply it to a slice summary."""
        return coalesce(
            F.sum(subtotal_col).over(
                self._across.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    def accumulate(
        self,
        df: DataFrame,
        measures: Mapping[str, str | Column],
        peek: Sequence[str] = (),
        group_facts: DataFrame | None = None,
    ) -> DataFrame:
        """Add running sums over whole groups. Rows stay partitioned by slice, so a second call does not reshuffle them.

        Args:
            measures: each entry adds ``<name>``, the inclusive running sum, and ``<name>_total``, the group total.
            peek: each of these columns adds ``next_<name>``, its value in the group's next row.
            group_facts: one row per group, whose non-key columns are added to the group's rows. They are joined
                via the slice summary, so a large group does not become a hot join key.
        """
        group_window = self._across.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Each result combines a value computed within the row's slice with one carried over from other slices.
        local_cols = {}
        slice_aggs = []
        carry_cols = {}
        result_cols = {}
        for name, measure in measures.items():
            local_cols[name] = coalesce(self.sum_so_far(measure), lit(0))
            slice_aggs.append(F.sum(measure).alias(name))
            carry_cols[f"_carried_{name}"] = self.sum_before(name)
            carry_cols[f"{name}_total"] = F.sum(name).over(group_window)
            result_cols[name] = col(name) + col(f"_carried_{name}")
        for name in peek:
            # Wrap the value in a struct to distinguish a null value from the end of the slice.
            local_cols[f"next_{name}"] = lead(struct(name)).over(self._inside)
            slice_aggs.append(any_value(f"_first_{name}").alias(name))
            carry_cols[f"_carried_{name}"] = lead(struct(name)).over(self._across)
            result_cols[f"next_{name}"] = coalesce(f"next_{name}", f"_carried_{name}")[
                name
            ]

        first_values_df = df.withColumns(
            {f"_first_{name}": first(name).over(self._inside) for name in peek}
        )
        summary_df = (
            self.summarize(first_values_df, *slice_aggs)
            .withColumns(carry_cols)
            .select(SLICE_COL, *self._by, *carry_cols)
        )
        if group_facts is not None:
            summary_df = join_groups(summary_df, group_facts, self._by, "left")
        # The summary restores the group columns, so drop them here and shuffle them only as part of the slice key.
        joined_df = (
            df.withColumns(local_cols)
            .drop(*self._by)
            .join(summary_df, SLICE_COL, "left")
        )
        return joined_df.withColumns(result_cols).drop(
            *[f"_carried_{name}" for name in (*measures, *peek)]
        )


def with_running_totals(
    df: DataFrame,
    key: SortKey,
    measures: Mapping[str, str | Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each measure, add ``<name>``, its inclusive running sum in ``key`` order, and ``<name>_total``, its group total."""
    slices = Slices(df, key, by)
    return slices.accumulate(slices.rows, measures).drop(SLICE_COL)


def with_positions(
    df: DataFrame,
    key: SortKey,
    by: Sequence[str] = (),
    group_facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the row's 0-based index within its group in ``key`` order, and any ``group_facts`` columns."""
    slices = Slices(df, key, by)
    numbered_df = slices.accumulate(
        slices.rows, {"position": lit(1)}, group_facts=group_facts
    )
    return numbered_df.withColumn("position", col("position") - 1).drop(
        SLICE_COL, "position_total"
    )


def first_rows(
    df: DataFrame,
    order_col: str,
    n: int,
    by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Return the first ``n`` rows of each group, ordered by a unique column, with a 1-based ``row_no``.

    For a small ``n`` Spark plans a rank filter as a top-k in every map task, so a large group shrinks
    before the shuffle. Beyond Spark's threshold for that plan, rows are ranked in slices.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        order = column(order_col).desc() if descending else column(order_col)
        numbered_df = df.withColumn(
            "row_no",
            row_number().over(Window.partitionBy(*map(column, by)).orderBy(order)),
        )
    else:
        ranked_df = with_positions(
            df, build_value_sort_key(df, order_col, descending), by
        )
        numbered_df = ranked_df.withColumn("row_no", col("position") + 1).drop(
            "position"
        )
    return numbered_df.where(col("row_no") <= n).withColumn(
        "row_no", col("row_no").cast("int")
    )


def _get_range_count(spark: SparkSession) -> int:
    return RANGES_PER_TASK * get_shuffle_partitions(spark)
