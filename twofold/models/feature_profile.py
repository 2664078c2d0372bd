"""Feature statistics for scaling and forest training, computed in one pass over the full training set.

Duplicate feature values are aggregated before the shuffle, and the distinct values are ranked in range partitions.
This gives exact quantiles without requiring any feature to fit in a single task.
"""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    posexplode,
    when,
)

from twofold.operators.ordering import Slices, build_value_sort_key
from twofold.operators.profiling import VALUES_PER_SLICE
from twofold.operators.scaling import with_scale
from twofold.sources.workspace import materialize

# Slightly above 0.5, so rounding error never determines the bin of a value exactly midway between two others.
_MIDPOINT_FRACTION = 0.500001


@dataclass(frozen=True)
class FeatureProfile:
    """Training set statistics. ``borders`` holds each feature's ascending upper bin edges; the last bin is unbounded.

    The edges are the minimum and evenly spaced quantiles, each shifted halfway to the next higher value. Every
    non-constant feature therefore has at least one edge, however rare its other values are.
    """

    n_rows: int
    positive_share: float
    means: list[float]
    scales: list[float]
    borders: list[np.ndarray]

    @classmethod
    def of(cls, train_df: DataFrame, max_bins: int) -> "FeatureProfile":
        """Profile rows with finite, equal-length ``features`` and a ``label`` of 0 or 1."""
        exploded_df = train_df.select(
            posexplode(array_append("features", col("label").cast("double")))
        )
        counts_df = materialize(
            exploded_df.groupBy("pos", "col").count(), "feature-values"
        )
        value = col("col")
        count = col("count")
        n_quantiles = max_bins - 1
        slices = Slices(
            counts_df,
            build_value_sort_key(counts_df, "col", min_range_size=VALUES_PER_SLICE),
            ["pos"],
        )
        ranked_df = slices.accumulate(
            slices.rows, {"n": count, "sum": count * value}, peek=["col"]
        )

        mean = col("sum_total") / col("n_total")
        bucket, prev_bucket = (
            ceil(n * n_quantiles / col("n_total")) for n in (col("n"), col("n") - count)
        )
        bin_edge = when(
            bucket > prev_bucket, value + _MIDPOINT_FRACTION * (col("next_col") - value)
        )
        summary_df = ranked_df.groupBy("pos").agg(
            F.sum(count).alias("n_rows"),
            F.max(mean).alias("mean"),
            (F.sum(count * (value - mean) ** 2) / F.sum(count)).alias("variance"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            collect_list(bin_edge).alias("borders"),
        )
        rows = sorted(with_scale(summary_df).collect())
        if not rows:
            raise ValueError("there are no rows to train on")
        *feature_rows, label_row = rows
        means = [row.mean for row in feature_rows]
        scales = [row.scale for row in feature_rows]
        return cls(
            label_row.n_rows,
            label_row.mean,
            means,
            scales,
            [np.unique(row.borders) for row in feature_rows],
        )

    def standardized(self) -> "FeatureProfile":
        """Return the profile of the same rows after standardization."""
        bin_edges = [
            (edges - mean) / scale
            for edges, mean, scale in zip(self.borders, self.means, self.scales)
        ]
        return replace(
            self,
            means=[0.0] * len(bin_edges),
            scales=[1.0] * len(bin_edges),
            borders=bin_edges,
        )
