import numpy as np
import pytest

from tests.support.random_trees import random_trees
from twofold.models.forest.scoring import ForestScorer
from twofold.models.forest.trees import Trees


@pytest.mark.parametrize("depth", [1, 8, 10])
def test_binned_scoring_of_large_batches_matches_tree_traversal(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    bin_edges = np.linspace(-2, 2, 127)
    trees, _ = random_trees(
        rng, 3, depth, 4, lambda features: rng.choice(bin_edges, len(features))
    )
    features = rng.choice(
        [*bin_edges, *rng.normal(size=100), np.nan, np.inf, -np.inf], (2500, 5)
    )
    expected = trees.probabilities(features)
    monkeypatch.delattr(Trees, "leaves")
    np.testing.assert_equal(ForestScorer(trees).probabilities(features), expected)


@pytest.mark.parametrize("depth", [0, 10])
def test_scores_trees_with_no_thresholds_or_too_many_to_bin(depth):
    rng = np.random.default_rng(depth)
    trees, _ = random_trees(
        rng, 3, depth, 2, lambda features: rng.normal(size=len(features))
    )
    features = rng.normal(size=(2500, 2))
    np.testing.assert_equal(
        ForestScorer(trees).probabilities(features), trees.probabilities(features)
    )
