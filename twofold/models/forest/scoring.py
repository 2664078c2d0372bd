"""Score large batches of rows using feature bins shared by all trees."""

from dataclasses import replace
from functools import cached_property

import numpy as np

from twofold.models.forest.blocks import Block, LeafRouter
from twofold.models.forest.trees import Trees

# Below this batch size, traversing the trees directly is faster than binning.
_MIN_ROWS = 2000
_MAX_BINS = 128


class ForestScorer:
    """Computes the same results as ``Trees.probabilities``, using each feature's split thresholds as its bin edges."""

    def __init__(self, trees: Trees):
        self._trees = trees

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        if (
            len(features) < _MIN_ROWS
            or not 0 < max(map(len, self._borders)) < _MAX_BINS
        ):
            return self._trees.probabilities(features)
        columns = zip(self._borders, features.T)
        # NaN never exceeds a threshold, so it goes in bin 0.
        bins = np.array(
            [
                np.searchsorted(edges, values) * ~np.isnan(values)
                for edges, values in columns
            ],
            np.uint8,
        )
        rows = np.arange(len(features))
        totals = np.zeros(len(features))
        block = Block(rows, 2 * bins)
        for router in self._routers:
            totals += router.look_up(self._trees.share, block, rows)
        return totals / self._trees.n_trees

    @cached_property
    def _nodes_by_feature(self) -> list[np.ndarray]:
        internal_nodes = np.flatnonzero(self._trees.threshold < np.inf)
        features = self._trees.feature[internal_nodes]
        return [
            internal_nodes[features == feature]
            for feature in range(self._trees.feature.max() + 1)
        ]

    @cached_property
    def _borders(self) -> list[np.ndarray]:
        return [
            np.unique(self._trees.threshold[nodes]) for nodes in self._nodes_by_feature
        ]

    @cached_property
    def _routers(self) -> list[LeafRouter]:
        thresholds = np.full(len(self._trees.left), 255, np.uint8)
        for nodes, edges in zip(self._nodes_by_feature, self._borders):
            thresholds[nodes] = (
                2 * np.searchsorted(edges, self._trees.threshold[nodes]) + 1
            )
        encoded = replace(self._trees, threshold=thresholds)
        n_bins = np.array([len(edges) + 1 for edges in self._borders])
        return [LeafRouter(encoded, tree, n_bins) for tree in range(encoded.n_trees)]
