from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array

from tests.support.results import pairwise_auc, collect_sorted_tuples
from twofold.models.feature_profile import FeatureProfile
from twofold.models.forest import Forest, ForestSettings, training
from twofold.models.forest.histograms import (
    Block,
    Bootstrap,
    Frontier,
    find_best_splits,
    build_class_histogram,
)
from twofold.models.forest.mllib import fit_mllib_forest
from twofold.models.forest.trees import Trees
from twofold.models.scaler import FeatureScaler
from twofold.models.tabular import cross_val_predict, fit_pipeline

SCHEMA = "id bigint, features array<double>, label int"
SMALL_FOREST = ForestSettings(num_trees=20, max_depth=4)


def make_noisy_rows(n_rows, seed):
    """Generate rows with noisy labels based on a two-feature interaction, a linear term and a rare indicator.

    The remaining features are uninformative.
    """
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.normal(size=(n_rows, 7)), rng.random(n_rows) < 0.02, np.full(n_rows, 5.0)]
    )
    labels = (
        x[:, 0] * x[:, 1] + x[:, 2] + 9 * x[:, 7] + rng.normal(0, 0.3, n_rows)
    ) > 0
    return list(zip(range(n_rows), x.tolist(), labels.astype(int).tolist()))


def weighted_gini(labels, weights):
    positive_rate = weights @ labels / weights.sum()
    return 2 * weights.sum() * positive_rate * (1 - positive_rate)


@pytest.mark.parametrize(
    ("tree", "leaves", "candidates"),
    [(0, [3], [[0, 3]]), (0, [4], [[1, 0]]), (2, [5, 6], [[2, 1], [3, 0]])],
)
def test_best_split_matches_exhaustive_search(tree, leaves, candidates):
    rng = np.random.default_rng(0)
    bins_per_feature = np.array([2, 7, 1, 128])
    bins = rng.integers(0, bins_per_feature, (400, 4)).astype(np.uint8)
    labels = rng.integers(0, 2, 400)
    hashes = rng.integers(-(2**63), 2**63, 400)
    thresholds = 2 * np.array([2, 90]) + 1
    trees = Trees.roots(3, 0.5).split(
        np.array([0, 2]), np.array([1, 3]), thresholds, np.zeros((2, 2))
    )
    in_leaf = {
        3: bins[:, 1] <= 2,
        4: bins[:, 1] > 2,
        5: bins[:, 3] <= 90,
        6: bins[:, 3] > 90,
    }
    frontier = Frontier(tree, np.array(leaves), np.array(candidates), bins_per_feature)
    bootstrap = Bootstrap(3, seed=0)
    codes = (2 * bins.T + labels).astype(np.uint8)
    blocks = [
        Block(hashes[rows], codes[:, rows].copy())
        for rows in (slice(0, 150), slice(150, 400))
    ]
    splits = find_best_splits(
        build_class_histogram(frontier, trees, bootstrap, blocks), frontier
    )

    assert list(splits["leaf"]) == leaves
    for i, leaf in enumerate(leaves):
        weights = bootstrap.copies(tree, hashes) * in_leaf[leaf] * 1.0
        impurity = {
            (feature, split_bin): weighted_gini(labels, weights * is_left)
            + weighted_gini(labels, weights * ~is_left)
            for feature in frontier.candidates[i]
            for split_bin in range(bins_per_feature[feature])
            if weights @ (is_left := bins[:, feature] <= split_bin)
            and weights @ ~is_left
        }
        assert impurity[splits["feature"][i], splits["bin"][i]] == pytest.approx(
            min(impurity.values())
        )
        left_weights = weights * (bins[:, splits["feature"][i]] <= splits["bin"][i])
        assert splits["left_share"][i] == pytest.approx(
            left_weights @ labels / left_weights.sum()
        )


@pytest.mark.parametrize("seed", range(20))
def test_histograms_match_row_by_row_counts_for_any_frontier(seed):
    rng = np.random.default_rng(seed)
    bootstrap = Bootstrap(1, seed)
    bins_per_feature = np.array([128, 1, 2, 2, 5])
    bins = rng.integers(0, bins_per_feature, (60, 5))
    labels = rng.integers(0, 2, 60)
    hashes = rng.integers(-(2**63), 2**63, 60)
    trees, leaves = Trees.roots(1, 0.5), np.array([0])
    for _ in range(seed % 5):
        features = rng.integers(0, 5, len(leaves))
        first_child = len(trees.tree)
        thresholds = 2 * rng.integers(bins_per_feature[features]) + 1
        trees = trees.split(leaves, features, thresholds, np.zeros((len(leaves), 2)))
        leaves = np.unique(rng.integers(first_child, len(trees.tree), 3))
    candidates = np.array([rng.permutation(5)[:2] for _ in leaves])
    frontier = Frontier(0, leaves, candidates, bins_per_feature)

    expected = np.zeros((frontier.offsets()[-1], 2))
    for row, label, weight in zip(bins, labels, bootstrap.copies(0, hashes)):
        node = 0
        while trees.left[node] != node:
            node = trees.left[node] + (
                2 * row[trees.feature[node]] > trees.threshold[node]
            )
        for leaf, feature, offset in zip(
            leaves.repeat(2), candidates.ravel(), frontier.offsets()
        ):
            expected[offset + row[feature], label] += weight * (leaf == node)
    block = Block(hashes, (2 * bins.T + labels).astype(np.uint8).copy())
    np.testing.assert_equal(
        build_class_histogram(frontier, trees, bootstrap, [block]), expected
    )


def test_bootstrap_samples_are_poisson_and_differ_between_trees():
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)
    weights_a, weights_b = (
        Bootstrap(2, seed=0).copies(tree, hashes) for tree in range(2)
    )
    assert (
        weights_a.mean(),
        weights_a.var(),
        (weights_a == 0).mean(),
    ) == pytest.approx((1, 1, np.exp(-1)), abs=0.02)
    assert abs(np.corrcoef(weights_a, weights_b)[0, 1]) < 0.02


def test_forest_auc_is_comparable_to_mllib_on_held_out_rows(frame):
    train_df, test_df = frame(make_noisy_rows(3000, 0), SCHEMA), frame(
        make_noisy_rows(2000, 1), SCHEMA
    )
    scored = (
        Forest("id", ForestSettings(num_trees=50, max_depth=6))
        .fit(train_df)
        .transform(test_df)
        .orderBy("id")
        .toPandas()
    )
    train_df, test_df = (
        df.withColumn("features", array_to_vector("features"))
        for df in (train_df, test_df)
    )
    mllib_df = (
        RandomForestClassifier(numTrees=50, maxDepth=6, seed=0)
        .fit(train_df)
        .transform(test_df)
        .orderBy("id")
    )
    mllib_scores = [
        row[0] for row in mllib_df.select(vector_to_array("probability")[1]).collect()
    ]
    assert pairwise_auc(scored.label, scored.probability) > max(
        0.88, pairwise_auc(scored.label, mllib_scores) - 0.015
    )
    assert np.corrcoef(scored.probability, mllib_scores)[0, 1] > 0.97
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_mllib_trained_trees_reproduce_mllib_probabilities(frame):
    df = frame(make_noisy_rows(500, 0), SCHEMA)
    settings = replace(SMALL_FOREST, use_mllib=True)
    mllib_df = fit_mllib_forest(df, settings).transform(
        df.withColumn("features", array_to_vector("features"))
    )
    scored_df = Forest("id", settings).fit(df).transform(df)
    expected = collect_sorted_tuples(
        mllib_df.select("id", vector_to_array("probability")[1])
    )
    np.testing.assert_allclose(
        collect_sorted_tuples(scored_df.select("id", "probability")),
        expected,
        atol=1e-12,
    )


def test_trees_are_independent_of_partitioning_and_memory_budget(frame, monkeypatch):
    rows = make_noisy_rows(12_000, 0)
    baseline_trees = (
        Forest("id", SMALL_FOREST).fit(frame(rows, SCHEMA).coalesce(1)).trees
    )
    monkeypatch.setattr(training, "MAX_BYTES_PER_TASK", 30_000)
    monkeypatch.setattr(training, "MAX_FAN_IN", 2)
    monkeypatch.setattr(training, "task_slots", lambda spark: 1)
    repartitioned_trees = (
        Forest("id", SMALL_FOREST).fit(frame(rows[::-1], SCHEMA).repartition(5)).trees
    )
    np.testing.assert_equal(vars(baseline_trees), vars(repartitioned_trees))
    assert (baseline_trees.n_trees, baseline_trees.depth) == (20, 4)


@pytest.mark.parametrize(
    ("rows", "probability"),
    [
        ([(0, [1.0], 1)], 1.0),
        ([(i, [float(i)], 0) for i in range(20)], 0.0),
        ([(i, [3.0, 3.0], int(i < 5)) for i in range(20)], 0.25),
        ([(i, [], int(i < 5)) for i in range(20)], 0.25),
    ],
)
def test_forest_predicts_class_prior_when_no_split_is_possible(
    frame, rows, probability
):
    model = fit_pipeline(frame(rows, SCHEMA), "id", SMALL_FOREST)
    scored_df = model.transform(frame([rows[0], (99, None, None)], SCHEMA).coalesce(1))
    assert collect_sorted_tuples(scored_df.select("id", "probability")) == [
        (0, probability),
        (99, None),
    ]


def test_bin_edges_are_exact_quantiles_of_all_rows(frame):
    rows = make_noisy_rows(3100, 0)
    values = np.array([features for _, features, _ in rows])
    profile = FeatureProfile.of(frame(rows, SCHEMA), max_bins=32)
    assert list(np.searchsorted(np.sort(values[:, 0]), profile.borders[0])) == list(
        range(1, 3100, 100)
    )
    assert [len(bin_edges) for bin_edges in profile.borders[-2:]] == [1, 0]
    np.testing.assert_allclose(
        [profile.means, profile.scales],
        [values.mean(axis=0), [*values.std(axis=0)[:-1], 1]],
    )


def test_forest_learns_very_rare_indicator_features(spark):
    indicators = ", ".join(
        f"double(id % 20000 = {remainder})" for remainder in range(4)
    )
    df = spark.range(200_000).selectExpr(
        "id", f"array({indicators}) AS features", "int(id % 20000 < 4) AS label"
    )
    scored_df = fit_pipeline(df, "id", SMALL_FOREST).transform(df.where("id < 5"))
    assert [
        prediction
        for _, prediction in collect_sorted_tuples(scored_df.select("id", "prediction"))
    ] == [1, 1, 1, 1, 0]


def test_training_on_empty_input_raises(frame):
    with pytest.raises(ValueError, match="no rows"):
        fit_pipeline(frame([], SCHEMA), "id", SMALL_FOREST)


def test_scaler_centres_features_and_leaves_constants_unscaled(frame):
    scaler = FeatureScaler().fit(
        frame([(x, [x, 0.1], 0) for x in (1, 2, 3, 4)], SCHEMA)
    )
    assert scaler.transform(
        frame([(0, [1, 2.1], 0)], SCHEMA)
    ).first().features == pytest.approx([-1.341641, 2])


def test_pipeline_model_save_load_round_trip(frame, tmp_path):
    df = frame(make_noisy_rows(300, 0), SCHEMA)
    model = fit_pipeline(df, "id", SMALL_FOREST)
    model.save(str(tmp_path / "pipeline"))
    assert collect_sorted_tuples(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df)
    ) == collect_sorted_tuples(model.transform(df))


def test_cross_validation_does_not_leak_held_out_rows(frame):
    rows = make_noisy_rows(300, 0)
    corrupted_rows = [
        (row_id, [1e6] * 9 if row_id < 20 else features, label)
        for row_id, features, label in rows
    ]
    before, after = (
        cross_val_predict(frame(input_rows, SCHEMA), "id", SMALL_FOREST)
        .where("id >= 20")
        .orderBy("id")
        .collect()
        for input_rows in (rows, corrupted_rows)
    )
    assert {
        before_row.fold
        for before_row, after_row in zip(before, after)
        if before_row != after_row
    } == {1, 2}
