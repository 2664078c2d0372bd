"""Train all trees of a forest together, with one pass over the data and one shuffle per level.

This follows PLANET (Panda et al., 2009). Features are binned once, to one byte each. At every level,
each task computes class counts per frontier leaf, candidate feature and bin over its partition. Spark
shuffles those histograms by tree, reducers sum them and select each leaf's best split, and only the
splits are collected. Every tree is fitted on a bootstrap sample of the *full* dataset, the number of
rows per task is bounded, and the result is independent of partitioning.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id

from twofold.cluster import BroadcastModel, cached, task_slots
from twofold.models.arrays import from_binary, to_binary, to_matrix
from twofold.models.feature_profile import FeatureProfile
from twofold.models.forest.blocks import Block, Bundle, find_bundles
from twofold.models.forest.histograms import (
    Bootstrap,
    Frontier,
    find_best_splits,
    build_class_histogram,
)
from twofold.models.forest.trees import Trees
from twofold.operators.sampling import seeded_hash

# Histogram size is independent of a task's row count, so each task needs enough rows to amortize it.
_MIN_ROWS_PER_TASK = 10_000
# A task keeps its binned rows in memory while it iterates over the trees.
MAX_BYTES_PER_TASK = 128 << 20
_HASH_BYTES = 8
_ROWS_PER_BLOCK = 80_000
# A bundle allocates counters per leaf and pattern, which only pays off with enough rows per leaf.
MIN_ROWS_PER_BUNDLED_LEAF = 200
# The number of input histogram rows that justifies the overhead of starting a reducer.
_HISTOGRAM_ROWS_PER_REDUCER = 1 << 21
# With more tasks than this, a tree's histograms are pre-aggregated in groups before the final reducer.
MAX_FAN_IN = 512

_HISTOGRAM_SCHEMA = "tree int, dtype string, counts binary"
_SPLIT_SCHEMA = (
    "leaf bigint, feature int, bin bigint, left_share double, right_share double"
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each split is chosen by Gini impurity among ``floor(sqrt(n_features))`` features.

    ``use_mllib`` trains with MLlib instead. It takes several times as long at the default tree count and
    depth, depends on the input partitioning, and can miss rare features because it derives bins from a sample.
    """

    num_trees: int = 200
    max_depth: int = 10
    max_bins: int = 32
    seed: int = 0
    use_mllib: bool = False

    def __post_init__(self) -> None:
        if self.num_trees < 1 or self.max_depth < 0 or not 2 <= self.max_bins <= 128:
            raise ValueError(
                f"a forest needs at least 1 tree, a depth of at least 0 and 2 to 128 bins: {self}"
            )


def fit_forest(
    train: DataFrame,
    id_col: str,
    settings: ForestSettings,
    profile: FeatureProfile | None = None,
) -> Trees:
    """Fit trees to rows with a unique id, finite, equal-length ``features`` and a ``label`` of 0 or 1.

    Passing a precomputed ``profile`` saves one pass over the data.
    """
    profile = profile or FeatureProfile.of(train, settings.max_bins)
    n_rows, borders = profile.n_rows, profile.borders
    trees = Trees.roots(settings.num_trees, profile.positive_share)
    if not borders:
        return trees

    n_slots = min(
        task_slots(train.sparkSession), math.ceil(n_rows / _MIN_ROWS_PER_TASK)
    )
    bins_per_feature = np.array([len(edges) + 1 for edges in borders])
    # One byte per feature, the row hash, and one bit per bin.
    row_bytes = len(borders) + _HASH_BYTES + math.ceil(bins_per_feature.sum() / 8)
    n_tasks = n_slots * math.ceil(n_rows * row_bytes / (n_slots * MAX_BYTES_PER_TASK))
    bootstrap = Bootstrap(settings.num_trees, settings.seed)
    frontier_leaves = np.arange(settings.num_trees)

    with cached(
        _encode_rows(train, id_col, borders, settings.seed).repartition(
            n_tasks, "row_hash"
        )
    ) as encoded_df:
        while len(frontier_leaves) and trees.depth < settings.max_depth:
            frontiers = _build_frontiers(
                trees, frontier_leaves, bins_per_feature, settings.seed
            )
            splits = _find_splits(
                encoded_df, n_tasks, frontiers, _with_code_thresholds(trees), bootstrap
            )
            leaf, feature, split_bin, *positive_rates = (
                column.to_numpy() for column in splits.sort_by("leaf").columns
            )

            first_child = len(trees.tree)
            trees = trees.split(
                leaf, feature, split_bin, np.column_stack(positive_rates)
            )
            child_rates = trees.share[first_child:]
            frontier_leaves = first_child + np.flatnonzero(
                (child_rates > 0) & (child_rates < 1)
            )
    return _with_value_thresholds(trees, borders)


def _find_splits(
    rows: DataFrame,
    n_tasks: int,
    frontiers: Mapping[int, Frontier],
    trees: Trees,
    bootstrap: Bootstrap,
) -> pa.Table:
    """Find the best split for every frontier leaf in one pass over the data."""
    with BroadcastModel(
        rows.sparkSession, (frontiers, trees, bootstrap)
    ) as broadcast_state:

        def build_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frontiers_by_tree, *forest_state = broadcast_state.load()
            blocks = list(_blocks(batches))
            bundles = _find_frontier_bundles(
                blocks, max(frontiers_by_tree.values(), key=lambda f: len(f.leaves))
            )
            for tree, frontier in frontiers_by_tree.items():
                yield _serialize_histogram(
                    tree,
                    build_class_histogram(frontier, *forest_state, blocks, bundles),
                )

        def select_splits(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            frontiers_by_tree, *_ = broadcast_state.load()
            for tree, histogram in _sum_histograms(batches):
                yield pa.record_batch(
                    find_best_splits(histogram, frontiers_by_tree[tree])
                )

        n_histogram_rows = n_tasks * sum(
            frontier.offsets()[-1] for frontier in frontiers.values()
        )
        n_reducers = min(
            math.ceil(n_histogram_rows / _HISTOGRAM_ROWS_PER_REDUCER),
            n_tasks,
            len(frontiers),
        )
        histograms = _tree_reduce_histograms(
            rows.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA), n_tasks
        )
        return (
            histograms.repartitionById(n_reducers, "tree")
            .mapInArrow(select_splits, _SPLIT_SCHEMA)
            .toArrow()
        )


def _tree_reduce_histograms(histograms: DataFrame, n_tasks: int) -> DataFrame:
    """Sum histograms across groups of tasks until each tree has at most ``MAX_FAN_IN`` partial histograms."""
    while n_tasks > MAX_FAN_IN:
        n_tasks = max(math.ceil(n_tasks / MAX_FAN_IN), MAX_FAN_IN)
        grouped_df = histograms.withColumn(
            "task", spark_partition_id()
        ).repartitionById(n_tasks, "task")
        histograms = grouped_df.mapInArrow(
            lambda batches: starmap(_serialize_histogram, _sum_histograms(batches)),
            _HISTOGRAM_SCHEMA,
        )
    return histograms


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield _batches_to_block(buffer)
            buffer = []
    if buffer:
        yield _batches_to_block(buffer)


def _batches_to_block(batches: list[pa.RecordBatch]) -> Block:
    """Concatenate batches into a block. Both arrays are copied so that the batches can be freed."""
    codes = np.vstack([from_binary(batch["codes"]) for batch in batches])
    return Block(
        np.concatenate([batch["row_hash"].to_numpy() for batch in batches]),
        codes.T.copy(),
    )


def _find_frontier_bundles(
    blocks: list[Block], largest_frontier: Frontier
) -> list[Bundle]:
    if sum(len(block.row_hashes) for block in blocks) < MIN_ROWS_PER_BUNDLED_LEAF * len(
        largest_frontier.leaves
    ):
        return []
    return find_bundles(
        blocks, largest_frontier.bins_per_feature, largest_frontier.candidates.shape[1]
    )


def _serialize_histogram(tree: int, histogram: np.ndarray) -> pa.RecordBatch:
    """Serialize a histogram as a single row, using the smallest dtype that fits its counts."""
    counts = histogram.astype(np.min_scalar_type(int(histogram.max())))
    return pa.record_batch(
        {
            "tree": np.int32([tree]),
            "dtype": [counts.dtype.str],
            "counts": [counts.tobytes()],
        }
    )


def _sum_histograms(
    batches: Iterator[pa.RecordBatch],
) -> Iterable[tuple[int, np.ndarray]]:
    totals = defaultdict(np.float64)
    for batch in batches:
        for row in batch.to_pylist():
            totals[row["tree"]] += np.frombuffer(row["counts"], row["dtype"]).reshape(
                -1, 2
            )
    return totals.items()


def _build_frontiers(
    trees: Trees, leaves: np.ndarray, bins_per_feature: np.ndarray, seed: int
) -> dict[int, Frontier]:
    """Build each tree's frontier, sampling candidate features per leaf. ``leaves`` must be sorted by tree."""
    candidates = _sample_candidate_features(
        len(leaves), len(bins_per_feature), [seed, 1, trees.depth]
    )
    tree_ids, starts = np.unique(trees.tree[leaves], return_index=True)
    tree_groups = zip(
        tree_ids.tolist(),
        np.split(leaves, starts[1:]),
        np.split(candidates, starts[1:]),
    )
    return {
        tree: Frontier(tree, *frontier_args, bins_per_feature)
        for tree, *frontier_args in tree_groups
    }


def _encode_rows(
    train: DataFrame, id_col: str, borders: list[np.ndarray], seed: int
) -> DataFrame:
    """Encode each row as ``row_hash`` and ``codes``, which has one byte per feature: ``2 * bin + label``."""
    broadcast_edges = BroadcastModel(train.sparkSession, borders)

    @arrow_udf("binary")
    def to_codes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        edges = broadcast_edges.load()
        for features, labels in batches:
            bins = [
                np.searchsorted(*pair).astype(np.uint8)
                for pair in zip(edges, to_matrix(features, len(edges)).T)
            ]
            yield to_binary(
                2 * np.column_stack(bins) + labels.to_numpy().astype(np.uint8)[:, None]
            )

    return train.select(
        seeded_hash(id_col, seed, 3).alias("row_hash"),
        to_codes("features", "label").alias("codes"),
    )


def _sample_candidate_features(
    n_leaves: int, n_features: int, seed: list[int]
) -> np.ndarray:
    """Sample features without replacement using Floyd's algorithm, vectorized over leaves."""
    rng = np.random.default_rng(seed)
    sampled = np.empty((n_leaves, math.isqrt(n_features)), dtype=np.int32)
    for slot, max_feature in enumerate(
        range(n_features - sampled.shape[1], n_features)
    ):
        draw = rng.integers(max_feature + 1, size=n_leaves)
        sampled[:, slot] = np.where(
            (sampled[:, :slot] == draw[:, None]).any(axis=1), max_feature, draw
        )
    return sampled


def _with_code_thresholds(trees: Trees) -> Trees:
    """Convert thresholds from bin indices to codes. Leaves get 255, which no code exceeds."""
    return replace(
        trees, threshold=np.minimum(2 * trees.threshold + 1, 255).astype(np.uint8)
    )


def _with_value_thresholds(trees: Trees, borders: list[np.ndarray]) -> Trees:
    """Convert thresholds from bin indices to feature values, so that scoring does not require binning."""
    edge_offsets = np.cumsum([0, *map(len, borders)])
    internal = np.isfinite(trees.threshold)
    threshold = trees.threshold.copy()
    threshold[internal] = np.concatenate(borders)[
        edge_offsets[trees.feature[internal]] + threshold[internal].astype(int)
    ]
    return replace(trees, threshold=threshold)
