"""Decision trees stored as flat arrays for vectorized traversal over batches of rows."""

from dataclasses import dataclass, replace

import numpy as np

# Score rows in blocks small enough to stay in the CPU cache while all trees read them.
_ROWS_IN_CACHE = 5000


@dataclass(frozen=True)
class Trees:
    """A forest stored as parallel arrays with one entry per node; node ``t`` is the root of tree ``t``.

    A row whose ``feature`` exceeds the ``threshold`` goes to node ``left + 1``, otherwise to ``left``. A
    leaf is its own left child and has an infinite threshold, so rows that reach it stay there. ``share``
    is the node's positive rate: the fraction of its training rows with label 1.
    """

    n_trees: int
    depth: int
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    share: np.ndarray

    @classmethod
    def roots(cls, n_trees: int, rate: float | np.ndarray) -> "Trees":
        """Create single-leaf trees with the given positive rate."""
        nodes = np.arange(n_trees)
        return cls(
            n_trees,
            0,
            nodes,
            np.zeros_like(nodes),
            np.full(n_trees, np.inf),
            nodes,
            np.full(n_trees, rate),
        )

    def split(
        self,
        leaves: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        child_rates: np.ndarray,
    ) -> "Trees":
        """Split the given leaves, adding a level. ``child_rates`` holds (left, right) positive rates per leaf."""
        children = len(self.tree) + np.arange(2 * len(leaves))
        updated = replace(
            self,
            depth=self.depth + 1,
            tree=np.append(self.tree, self.tree[leaves].repeat(2)),
            feature=np.append(self.feature, np.zeros_like(children)),
            threshold=np.append(self.threshold, np.full(len(children), np.inf)),
            left=np.append(self.left, children),
            share=np.append(self.share, child_rates),
        )
        updated.feature[leaves], updated.threshold[leaves], updated.left[leaves] = (
            feature,
            threshold,
            children[::2],
        )
        return updated

    def leaves(self, tree: int, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the leaf that each of the given rows reaches in one tree. ``values`` has shape (features, rows)."""
        return self.descend(np.full(len(rows), tree), self.depth, values, rows)

    def descend(
        self, nodes: np.ndarray, n_levels: int, values: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the node each row reaches after descending ``n_levels`` from its starting node."""
        for _ in range(n_levels):
            flat_idx = gather(self.feature, nodes)
            flat_idx *= values.shape[1]
            flat_idx += rows
            goes_right = gather(values, flat_idx) > gather(self.threshold, nodes)
            nodes = gather(self.left, nodes)
            nodes += goes_right
        return nodes

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability: its leaf's positive rate, averaged over all trees."""
        totals = np.zeros(len(features))
        for start in range(0, len(features), _ROWS_IN_CACHE):
            values = np.ascontiguousarray(features[start : start + _ROWS_IN_CACHE].T)
            rows = np.arange(values.shape[1])
            for tree in range(self.n_trees):
                totals[start : start + len(rows)] += gather(
                    self.share, self.leaves(tree, values, rows)
                )
        return totals / self.n_trees


def gather(array: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``array.ravel()[indices]``. Indices must be valid; skipping the bounds check saves a third of the time."""
    return array.take(indices, mode="wrap")
