import numpy as np
import pytest

from tests.support.random_trees import random_trees
from twofold.models.forest.blocks import Block, find_bundles
from twofold.models.forest.histograms import Bootstrap, Frontier, build_class_histogram


@pytest.mark.parametrize("depth", [0, 3, 8, 10])
def test_bundling_indicator_features_preserves_histogram(depth):
    rng = np.random.default_rng(depth)
    bootstrap = Bootstrap(1, 0)
    n = 3001
    bins_per_feature = np.array([32, 128, 9, 1, 3] + [2] * 32)
    indicators = [rng.integers(17, size=(n, 1)) == np.arange(16) for _ in range(2)]
    bins = np.hstack([rng.integers(bins_per_feature[:5], size=(n, 5)), *indicators])
    labels = rng.integers(2, size=n)
    hashes = rng.integers(-(2**63), 2**63, n)
    codes = (2 * bins.T + labels).astype(np.uint8)
    trees, leaves = random_trees(
        rng,
        1,
        depth,
        8,
        lambda features: 2 * rng.integers(bins_per_feature[features]) + 1,
    )
    frontier = Frontier(
        0, leaves, np.array([rng.permutation(37)[:6] for _ in leaves]), bins_per_feature
    )

    expected = np.zeros((frontier.offsets()[-1], 2))
    leaf_by_row = trees.leaves(0, codes, np.arange(n))
    for leaf, feature, offset in zip(
        leaves.repeat(6), frontier.candidates.ravel(), frontier.offsets()
    ):
        np.add.at(
            expected,
            (offset + bins[:, feature], labels),
            bootstrap.copies(0, hashes) * (leaf_by_row == leaf) * 1.0,
        )
    blocks = [
        Block(hashes[rows], codes[:, rows].copy())
        for rows in (slice(0, 1000), slice(1000, n))
    ]
    bundles = find_bundles(blocks, bins_per_feature, 6)
    assert len(bundles) == 2 and sum(len(bundle.features) for bundle in bundles) == 34
    assert expected.any()
    np.testing.assert_equal(
        build_class_histogram(frontier, trees, bootstrap, blocks, bundles), expected
    )


def test_many_independent_binary_features_are_not_bundled():
    codes = np.random.default_rng(0).integers(2, size=(100, 5000), dtype=np.uint8) * 2
    assert find_bundles([Block(np.arange(5000), codes)], np.full(100, 2), 10) == []
