"""Generate decision trees with random splits."""

from collections.abc import Callable

import numpy as np

from twofold.models.forest.trees import Trees


def random_trees(
    rng: np.random.Generator,
    n_trees: int,
    depth: int,
    n_features: int,
    threshold_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[Trees, np.ndarray]:
    """Return random trees in which some branches stop early, and the indices of most of their deepest leaves."""
    trees = Trees.roots(n_trees, 0.5)
    leaves = np.arange(n_trees)
    for _ in range(depth):
        features = rng.integers(n_features, size=len(leaves))
        first_child = len(trees.tree)
        trees = trees.split(
            leaves, features, threshold_fn(features), rng.random((len(leaves), 2))
        )
        leaves = np.delete(np.arange(first_child, len(trees.tree)), slice(5, None, 11))
    return trees, leaves
