from dataclasses import replace

import numpy as np
import pytest

from tests.support.results import collect_sorted_tuples
from twofold.models.head import (
    HeadSettings,
    fit_converged_head,
    compute_learning_curve,
    load_head,
    compute_loss_gradient,
    train_head,
)

SCHEMA = "id bigint, vector array<double>, label int"
INITIAL_HEAD = np.array([0.3, -0.2, 0.1, 0.05])


@pytest.fixture(scope="module")
def examples():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 3)) * [1, 3, 0.2] + [0, 5, 0]
    return x, (x[:, 0] - x[:, 1] / 3 + rng.normal(1.5, 0.5, 500) > 0).astype(int)


@pytest.fixture(scope="module")
def train(frame, examples):
    return frame(zip(range(500), *(array.tolist() for array in examples)), SCHEMA)


def mean_loss(examples, head):
    x, y = examples
    logits = x @ head[:-1] + head[-1]
    return np.mean(np.logaddexp(0, logits) - logits * y)


def finite_differences(examples, head):
    steps = np.eye(4) * 1e-6
    return (
        np.array(
            [
                mean_loss(examples, head + step) - mean_loss(examples, head - step)
                for step in steps
            ]
        )
        / 2e-6
    )


def test_gradient_matches_finite_differences(train, examples):
    _, gradient, n_rows = zip(
        *collect_sorted_tuples(compute_loss_gradient(train, INITIAL_HEAD))
    )
    assert gradient == pytest.approx(
        finite_differences(examples, INITIAL_HEAD), abs=1e-8
    )
    assert set(n_rows) == {500}
    assert collect_sorted_tuples(
        compute_loss_gradient(train.limit(0), INITIAL_HEAD)
    ) == [(index, None, 0) for index in range(4)]


def test_full_batch_training_matches_reference_adam(train, examples, tmp_path):
    history = train_head(
        train,
        "id",
        INITIAL_HEAD,
        HeadSettings(5, 0.1, steps_per_epoch=1),
        str(tmp_path),
    )
    head = INITIAL_HEAD
    first_moment = 0
    second_moment = 0
    for step, checkpoint in enumerate(history, 1):
        gradient = finite_differences(examples, head)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        head = head - 0.1 * (first_moment / (1 - 0.9**step)) / (
            np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        )
        assert checkpoint.head == pytest.approx(head, abs=1e-6)
    curve_df = compute_learning_curve(
        train.selectExpr("*", "'train' AS split"),
        [checkpoint.head for checkpoint in history],
    )
    losses = [mean_loss(examples, checkpoint.head) for checkpoint in history]
    assert collect_sorted_tuples(curve_df) == [
        (epoch, pytest.approx(loss), None, None) for epoch, loss in enumerate(losses)
    ]


def test_resumed_mini_batch_training_matches_uninterrupted_run(
    spark, train, examples, tmp_path
):
    settings = HeadSettings(epochs=3, steps_per_epoch=3)
    resume_dir = str(tmp_path / "resumed")
    uninterrupted = train_head(
        train, "id", INITIAL_HEAD, settings, str(tmp_path / "unbroken")
    )[-1]
    train_head(
        train.repartition(3),
        "id",
        INITIAL_HEAD,
        replace(settings, epochs=1),
        resume_dir,
    )
    assert [
        checkpoint.epochs
        for checkpoint in train_head(train, "id", np.zeros(4), settings, resume_dir)
    ] == [2, 3]
    assert load_head(spark, resume_dir).head == pytest.approx(
        uninterrupted.head, rel=1e-12
    )
    assert load_head(spark, resume_dir).adam.steps == 9
    assert mean_loss(examples, uninterrupted.head) < mean_loss(examples, INITIAL_HEAD)


def test_batch_size_determines_step_count(train, tmp_path):
    (checkpoint,) = train_head(
        train, "id", INITIAL_HEAD, HeadSettings(epochs=1, batch_size=120), str(tmp_path)
    )
    assert checkpoint.adam.steps == 5


def test_training_step_runs_one_task_per_input_partition(spark, tmp_path):
    df = spark.range(0, 500, 1, numPartitions=70).selectExpr(
        "id", "array(1d, 2d, id) AS vector", "1 AS label"
    )
    train_head(
        df, "id", INITIAL_HEAD, HeadSettings(epochs=1, steps_per_epoch=1), str(tmp_path)
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stages = [
        stage
        for job in sorted(tracker.getJobIdsForGroup())[-2:]
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(
            tracker.getStageInfo(stage).numTasks
            for stage in stages
            if tracker.getStageInfo(stage)
        )
        == 70
    )


def test_empty_input_leaves_head_unchanged(train, tmp_path):
    (checkpoint,) = train_head(
        train.limit(0),
        "id",
        INITIAL_HEAD,
        HeadSettings(epochs=1, steps_per_epoch=2),
        str(tmp_path),
    )
    assert (list(checkpoint.head), checkpoint.adam.steps) == (list(INITIAL_HEAD), 0)


@pytest.mark.parametrize(
    "condition",
    ["true", "label = 1", "label = 0", "label = int(vector[0] > 0)", "id < 3"],
)
def test_converged_head_is_finite_with_near_zero_gradient(train, condition):
    df = train.where(condition)
    head = fit_converged_head(df, width=3)
    assert np.isfinite(head).all()
    assert (
        max(abs(row.gradient) for row in compute_loss_gradient(df, head).collect())
        < 1e-5
    )
