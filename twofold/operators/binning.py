"""Compute bin counts over a full table for histograms and pair plots."""

import itertools
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    inline,
    isnan,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from twofold.functions.columns import array_literal
from twofold.functions.missing import finite
from twofold.operators.profiling import (
    SPARSE_THRESHOLD,
    is_sparse,
    unpivot_numeric_columns,
)

N_BINS = 10


@dataclass(frozen=True)
class ValueRange:
    """The minimum and maximum of a column's finite values."""

    column_name: str
    lo: float
    hi: float

    def bin_no(self, bins: int) -> Column:
        """Return the 1-based equal-width bin index of the column's value, or null if the value is not finite."""
        value = finite(self.column_name)
        scaled_value = (
            (bins * (value - self.lo)) / (self.hi - self.lo)
            if self.hi > self.lo
            else lit(0)
        )
        return when(
            value.isNotNull(), least(scaled_value, lit(bins - 1)).cast("int") + 1
        )


def get_usable_ranges(
    df: DataFrame, cols: Sequence[str], threshold: float = SPARSE_THRESHOLD
) -> list[ValueRange]:
    """Return the value ranges of non-sparse columns with at least one finite value, in ``cols`` order."""
    value = finite("value")
    is_missing = isnull("value") | isnan("value")
    by_column = unpivot_numeric_columns(df, cols).groupBy("column_no")
    stats_df = by_column.agg(
        F.min(value),
        F.max(value),
        is_sparse(count_if(is_missing) / count("*"), threshold),
    )
    bounds = [
        (col_idx, lo, hi)
        for col_idx, lo, hi, sparse in stats_df.collect()
        if lo is not None and not sparse
    ]
    return [ValueRange(cols[col_idx], lo, hi) for col_idx, lo, hi in sorted(bounds)]


def compute_histograms(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = N_BINS,
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Return ``n_values`` per usable column and ``bin``, including empty bins, with the column's ``lo`` and ``hi``."""
    ranges = get_usable_ranges(df, cols, threshold)
    range_structs = array_literal(
        map(asdict, ranges), "struct<column_name: string, lo: double, hi: double>"
    )
    counts = array(*[count_if(col("col") == bin_no) for bin_no in range(1, bins + 1)])
    return (
        df.select(posexplode(_assign_bins(ranges, bins)))
        .groupBy("pos")
        .agg(counts.alias("counts"))
        .select(
            range_structs[col("pos")].alias("range"),
            posexplode("counts").alias("bin", "n_values"),
        )
        .select(
            "range.column_name",
            (col("bin") + 1).alias("bin"),
            "range.lo",
            "range.hi",
            "n_values",
        )
    )


def compute_pair_grid(
    df: DataFrame,
    cols: Sequence[str],
    bins: int = N_BINS,
    threshold: float = SPARSE_THRESHOLD,
) -> DataFrame:
    """Compute a 2D histogram for each pair of usable columns: ``n_rows`` per non-empty (``x_bin``, ``y_bin``) cell.

    Each value is binned once, and each task shuffles at most one count per column pair and cell.
    """
    ranges = get_usable_ranges(df, cols, threshold)
    col_names = array_literal(
        [value_range.column_name for value_range in ranges], "string"
    )
    column_pairs = [
        {"x": x, "y": y} for x, y in itertools.combinations(range(len(ranges)), 2)
    ]
    x, y = col("x"), col("y")
    return (
        df.select(_assign_bins(ranges, bins).alias("bins"))
        .select("bins", inline(array_literal(column_pairs, "struct<x: int, y: int>")))
        .select(x, y, get("bins", x).alias("x_bin"), get("bins", y).alias("y_bin"))
        .na.drop()
        .groupBy(x, y, "x_bin", "y_bin")
        .agg(count("*").alias("n_rows"))
        .select(
            col_names[x].alias("x_column"),
            col_names[y].alias("y_column"),
            "x_bin",
            "y_bin",
            "n_rows",
        )
    )


def _assign_bins(ranges: Sequence[ValueRange], bins: int) -> Column:
    return array(*[value_range.bin_no(bins) for value_range in ranges]).cast(
        "array<int>"
    )
