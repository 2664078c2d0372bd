"""Executor-side computations for each level of the forest: per-bin class counts and best-split selection."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from twofold.models.forest.blocks import Block, Bundle, LeafRouter
from twofold.models.forest.trees import Trees, gather

_DRAW_BITS = 16
_MAX_COPIES = 10
# Once more than this fraction of leaves have no candidates left, filtering out their rows is worth the cost.
_IDLE_LEAVES = 0.4


class Bootstrap:
    """Computes how many times each row occurs in each tree's bootstrap sample.

    The count is a Poisson(1) draw, which is the limit of sampling with replacement and needs no
    coordination between tasks. It is derived from a hash of the row's id, so samples are deterministic
    across passes and retries.
    """

    def __init__(self, n_trees: int, seed: int):
        self._multipliers = np.random.default_rng(seed).integers(
            1 << 64, size=n_trees, dtype=np.uint64
        ) | np.uint64(1)
        poisson_cdf = np.cumsum(
            [math.exp(-1) / math.factorial(k) for k in range(_MAX_COPIES)]
        )
        probabilities = (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
        self._copies_by_draw = np.searchsorted(poisson_cdf, probabilities).astype(
            np.uint8
        )

    def copies(self, tree: int, row_hashes: np.ndarray) -> np.ndarray:
        draws = (row_hashes.view(np.uint64) * self._multipliers[tree]) >> np.uint64(
            64 - _DRAW_BITS
        )
        return self._copies_by_draw.take(draws.view(np.int64))


@dataclass(frozen=True)
class Frontier:
    """The splittable leaves of one tree, in ascending order, each with its own candidate features.

    A frontier's histogram has a row for each leaf, candidate and bin, in that order, and a column per class.
    """

    tree: int
    leaves: np.ndarray
    candidates: np.ndarray
    bins_per_feature: np.ndarray

    def offsets(self) -> np.ndarray:
        """Return the starting histogram row of each (leaf, candidate) pair, followed by the total row count."""
        return np.append(0, self.bins_per_feature[self.candidates].cumsum())


def build_class_histogram(
    frontier: Frontier,
    trees: Trees,
    bootstrap: Bootstrap,
    blocks: Sequence[Block],
    bundles: Sequence[Bundle] = (),
) -> np.ndarray:
    """Build the frontier's class histogram over the given blocks. Tree thresholds must be expressed as codes.

    Each row is counted once per bundle and once per unbundled candidate feature of its leaf.
    """
    candidates = frontier.candidates
    offsets = frontier.offsets()
    n_leaves = len(frontier.leaves)
    row_offsets = offsets[:-1].reshape(candidates.shape)
    is_bundled = np.isin(
        candidates, [feature for bundle in bundles for feature in bundle.features]
    )
    # Per-leaf lookup tables, unbundled candidates first. A final sentinel maps rows outside the frontier to scratch cells.
    n_unbundled = np.append((~is_bundled).sum(axis=1), 0)
    order = np.argsort(is_bundled, axis=1, kind="stable")
    features, cell_offsets = (
        np.vstack(
            [
                np.take_along_axis(np.where(is_bundled, fill, table), order, 1),
                [fill] * order.shape[1],
            ]
        ).T.copy()
        for table, fill in ((candidates, 0), (2 * row_offsets, 2 * offsets[-1]))
    )
    filter_flags = [
        (n_unbundled[:-1] <= slot).mean() > _IDLE_LEAVES
        for slot in range(n_unbundled.max())
    ]

    router = LeafRouter(trees, frontier.tree, frontier.bins_per_feature)
    node_to_leaf = np.full(len(trees.left), n_leaves)
    node_to_leaf[frontier.leaves] = np.arange(n_leaves)
    histogram = np.zeros(2 * (offsets[-1] + frontier.bins_per_feature[0]), np.uint32)
    pattern_counts = [
        np.zeros((n_leaves + 1, 2, len(bundle.bins)), np.uint32) for bundle in bundles
    ]
    for block_idx, block in enumerate(blocks):
        n_copies = bootstrap.copies(frontier.tree, block.row_hashes)
        rows = np.flatnonzero(n_copies > 0)
        leaf_idx = router.look_up(node_to_leaf, block, rows)
        weights = gather(n_copies, rows).astype(np.uint32)
        for bundle, counts in zip(bundles, pattern_counts):
            cell_idx = leaf_idx * counts[0].size
            cell_idx += gather(bundle.codes[block_idx], rows)
            np.add.at(counts.ravel(), cell_idx, weights)
        for slot, should_filter in enumerate(filter_flags):
            if should_filter:
                active = np.flatnonzero(gather(n_unbundled > slot, leaf_idx))
                rows = gather(rows, active)
                leaf_idx = gather(leaf_idx, active)
                weights = gather(weights, active)
            code_idx = gather(features[slot] * len(n_copies), leaf_idx)
            cell_idx = gather(cell_offsets[slot], leaf_idx)
            code_idx += rows
            cell_idx += gather(block.codes, code_idx)
            np.add.at(histogram, cell_idx, weights)

    histogram = histogram.reshape(-1, 2)[: offsets[-1]]
    for bundle, counts in zip(bundles, pattern_counts):
        _unbundle_counts(bundle, counts[:-1], frontier, histogram)
    return histogram


def _unbundle_counts(
    bundle: Bundle, counts: np.ndarray, frontier: Frontier, histogram: np.ndarray
) -> None:
    """Fill the histogram rows of the bundle's features from its counts per leaf, class and pattern."""
    candidate_idx = np.flatnonzero(np.isin(frontier.candidates, bundle.features))
    features = frontier.candidates.take(candidate_idx)
    row_offsets = frontier.offsets().take(candidate_idx)
    bins = bundle.bins.T[np.searchsorted(bundle.features, features)]
    counts = counts[candidate_idx // frontier.candidates.shape[1]]
    n_bins = frontier.bins_per_feature[features]
    for bin_idx in range(n_bins.max(initial=0)):
        class_counts = np.einsum(
            "fcp,fp->fc", counts, (bins == bin_idx).astype(np.uint32)
        )
        histogram[row_offsets[bin_idx < n_bins] + bin_idx] = class_counts[
            bin_idx < n_bins
        ]


def find_best_splits(
    histogram: np.ndarray, frontier: Frontier
) -> dict[str, np.ndarray]:
    """Find the split with the lowest Gini impurity for each leaf, skipping leaves with no positive gain.

    Returns the ``leaf``, the ``feature``, the last ``bin`` on the left, and each child's positive rate.
    """
    offsets = frontier.offsets()
    n_candidates = frontier.candidates.shape[1]
    row_to_candidate = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
    cumulative_counts = np.vstack([np.zeros(2), histogram.cumsum(axis=0)])
    left = cumulative_counts[1:] - cumulative_counts[offsets[:-1]].take(
        row_to_candidate, axis=0
    )
    right = (
        cumulative_counts[offsets[1:]].take(row_to_candidate, axis=0)
        - cumulative_counts[1:]
    )

    n_left = left[:, 0] + left[:, 1]
    n_right = right[:, 0] + right[:, 1]
    left_rate = left[:, 1] / np.maximum(n_left, 1)
    right_rate = right[:, 1] / np.maximum(n_right, 1)
    # With two classes, this is the decrease in Gini impurity times a factor that is constant within a leaf.
    gain = n_left * n_right * (left_rate - right_rate) ** 2

    row_to_leaf = row_to_candidate // n_candidates
    best_gain = np.maximum.reduceat(gain, offsets[:-1:n_candidates])
    best_rows = np.flatnonzero((gain > 0) & (gain == best_gain.take(row_to_leaf)))
    leaf_idx, first_best_idx = np.unique(row_to_leaf[best_rows], return_index=True)
    split_rows = best_rows[first_best_idx]
    return {
        "leaf": frontier.leaves[leaf_idx],
        "feature": frontier.candidates.ravel()[row_to_candidate[split_rows]],
        "bin": split_rows - offsets[row_to_candidate[split_rows]],
        "left_share": left_rate[split_rows],
        "right_share": right_rate[split_rows],
    }
