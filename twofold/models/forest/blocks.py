"""Representations of a task's binned rows that are computed once and reused by every tree."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

from twofold.models.forest.trees import Trees, gather

# The number of levels whose path bits fit in a byte. Deeper levels have so many nodes that per-row traversal is cheaper.
_TOP_LEVELS = 8
_MAX_PATTERNS = 320
_MAX_BUNDLED_BINS = 4


@dataclass
class Block:
    """A batch of thousands of training rows. ``codes`` has shape (features, rows) and holds ``2 * bin + label``."""

    row_hashes: np.ndarray
    codes: np.ndarray
    _beyond: np.ndarray | None = field(default=None, init=False)

    def beyond(self, bins_per_feature: np.ndarray) -> np.ndarray:
        """Return a cached bitset per feature and bin that marks the rows falling in a higher bin."""
        if self._beyond is None:
            bins = np.pad(self.codes >> 1, [(0, 0), (0, -len(self.row_hashes) % 64)])
            masks = (
                bin_ids > np.arange(n, dtype=np.uint8)[:, None]
                for bin_ids, n in zip(bins, bins_per_feature)
            )
            self._beyond = np.vstack(
                [np.packbits(mask, axis=1) for mask in masks]
            ).view(np.uint64)
        return self._beyond


@dataclass(frozen=True)
class Bundle:
    """Features with few distinct bin combinations, such as one-hot columns, that can be counted as a single feature.

    ``bins`` has a row per combination, or *pattern*, and a column per feature. ``codes`` holds, per block, each row's
    pattern id, offset by the number of patterns if its label is 1.
    """

    features: list[int]
    bins: np.ndarray
    codes: list[np.ndarray]


def find_bundles(
    blocks: Sequence[Block], bins_per_feature: np.ndarray, n_candidates: int
) -> list[Bundle]:
    """Bundle adjacent low-cardinality features, keeping only bundles that average more than one candidate per leaf."""
    bundles = []
    pending = np.flatnonzero(bins_per_feature <= _MAX_BUNDLED_BINS).tolist()
    while len(pending) * n_candidates > len(bins_per_feature):
        features, bins = [], np.zeros((1, 0), np.uint8)
        patterns = [np.zeros(len(block.row_hashes), np.uint16) for block in blocks]
        while pending:
            n_bins = int(bins_per_feature[pending[0]])
            extended_patterns = [
                ids * n_bins + (block.codes[pending[0]] >> 1)
                for ids, block in zip(patterns, blocks)
            ]
            seen = (
                sum(
                    np.bincount(ids, minlength=len(bins) * n_bins)
                    for ids in extended_patterns
                )
                > 0
            )
            if seen.sum() > _MAX_PATTERNS:
                break
            new_ids, (old_ids, new_bins) = (seen.cumsum() - 1).astype(
                np.uint16
            ), np.divmod(np.flatnonzero(seen), n_bins)
            patterns = [gather(new_ids, ids) for ids in extended_patterns]
            bins = np.column_stack([bins[old_ids], new_bins.astype(np.uint8)])
            features.append(pending.pop(0))
        if len(features) * n_candidates > len(bins_per_feature):
            codes = [
                ids + (block.codes[0] & 1).astype(np.uint16) * len(bins)
                for ids, block in zip(patterns, blocks)
            ]
            bundles.append(Bundle(features, bins, codes))
    return bundles


class LeafRouter:
    """Routes rows to their leaves in one tree, whose thresholds must be expressed as codes.

    The top levels are traversed with bitsets, 64 rows at a time. Their nodes are indexed by their path from the root.
    """

    def __init__(self, trees: Trees, tree: int, bins_per_feature: np.ndarray):
        self._trees = trees
        self._bins_per_feature = bins_per_feature
        self._tests = []
        ends = bins_per_feature.cumsum()
        nodes = np.array([tree])
        for _ in range(min(trees.depth, _TOP_LEVELS)):
            feature = trees.feature[nodes]
            split_bin = np.minimum(trees.threshold[nodes], 255).astype(np.int64) // 2
            self._tests.append(
                np.minimum(
                    ends[feature] - bins_per_feature[feature] + split_bin,
                    ends[feature] - 1,
                )
            )
            nodes = np.append(
                trees.left[nodes], trees.left[nodes] + (trees.left[nodes] != nodes)
            )
        self._nodes = nodes

    def look_up(
        self, node_values: np.ndarray, block: Block, rows: np.ndarray
    ) -> np.ndarray:
        """Return the ``node_values`` entry of the leaf reached by each of the given rows in a block."""
        paths = gather(self._turns(block), rows)
        remaining_levels = self._trees.depth - len(self._tests)
        if not remaining_levels:
            return gather(gather(node_values, self._nodes), paths)
        return gather(
            node_values,
            self._trees.descend(
                gather(self._nodes, paths), remaining_levels, block.codes, rows
            ),
        )

    def _turns(self, block: Block) -> np.ndarray:
        """Encode each row's path as a byte, least significant bit first, where a set bit means the right branch."""
        split_masks = block.beyond(self._bins_per_feature)
        node_masks = np.empty((len(self._nodes), split_masks.shape[1]), np.uint64)
        node_masks[0] = np.iinfo(np.uint64).max
        paths = np.zeros(8 * split_masks.shape[1], np.uint64)
        for level, mask_indices in enumerate(self._tests):
            left = node_masks[: len(mask_indices)]
            right = node_masks[len(mask_indices) : 2 * len(mask_indices)]
            split_masks.take(mask_indices, axis=0, out=right, mode="wrap")
            right &= left
            if level + 1 < len(self._tests):
                left ^= right
            paths |= np.unpackbits(np.bitwise_or.reduce(right).view(np.uint8)).view(
                np.uint64
            ) << np.uint64(level)
        return paths.view(np.uint8)
