import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, rand, randn

from tests.support.results import (
    assert_roc_curve_close,
    pairwise_auc,
    collect_sorted_tuples,
)
from twofold.operators.curves import (
    no_skill_baseline,
    pr_curve,
    roc_auc,
    compute_roc_curve,
)
from twofold.operators.metrics import sweep_thresholds
from twofold.operators.sketched_curves import approx_roc_auc, approx_roc_curve

SCORE_SCHEMA = "label int, score double"


@pytest.fixture(scope="module")
def eight_scores(frame):
    return frame(
        zip([1, 1, 0, 1, 0, 0, 0, 0], [0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.2, 0.1]),
        SCORE_SCHEMA,
    )


@pytest.fixture(scope="module")
def hard_to_sketch(spark):
    """Return 150,000 scores for each of three models: no ties, many ties, and tightly clustered scores."""
    df = spark.range(150_000).withColumn("label", (rand(1) < 0.1).cast("int"))
    df = df.withColumn("signal", randn(2) + col("label"))
    signal = col("signal")
    model_scores = array(signal, F.round(signal), 0.5 + signal * 1e-12)
    return df.select("label", posexplode(model_scores).alias("model", "score"))


def test_roc_and_pr_curves_match_known_values(eight_scores):
    assert collect_sorted_tuples(roc_auc(eight_scores, "label", "score")) == [
        (3, 5, pytest.approx(13 / 15), 0.5)
    ]
    assert collect_sorted_tuples(compute_roc_curve(eight_scores, "label", "score")) == [
        (0, None, 0, 0),
        (1, 0.9, 0, 1 / 3),
        (2, 0.5, 0.4, 1),
        (3, 0.1, 1, 1),
    ]
    assert (
        compute_roc_curve(
            eight_scores, "label", "score", drop_intermediate=False
        ).count()
        == 7
    )
    assert collect_sorted_tuples(pr_curve(eight_scores, "label", "score")) == [
        (0.5, 0.6, 1),
        (0.8, 2 / 3, 2 / 3),
        (0.9, 1, 1 / 3),
    ]


def test_threshold_sweep_is_inclusive_and_keeps_thresholds_without_matches(
    eight_scores,
):
    sweep_df = sweep_thresholds(eight_scores, "label", "score", [1, 0.8])
    assert collect_sorted_tuples(sweep_df) == [
        (0.8, 3, 2, 2 / 3, 2 / 3),
        (1, 0, 0, 0, 0),
    ]


def test_single_class_returns_null_auc_and_empty_curves(eight_scores):
    negatives_df = eight_scores.where("label = 0")
    assert collect_sorted_tuples(roc_auc(negatives_df, "label", "score")) == [
        (0, 5, None, None)
    ]
    assert collect_sorted_tuples(approx_roc_auc(negatives_df, "label", "score")) == [
        (0, 5, None)
    ]
    for curve_fn in (no_skill_baseline, pr_curve, approx_roc_curve):
        assert curve_fn(negatives_df, "label", "score").count() == 0


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 1), st.floats(-1, 1) | st.sampled_from([0.25, 0.5])),
        min_size=20,
    )
)
def test_auc_matches_pairwise_auc_and_trapezoidal_roc_area(frame, rows):
    rows = [*rows, (0, 0.5), (1, 0.5)]
    expected = pairwise_auc(*zip(*rows))
    assert roc_auc(
        frame(rows, SCORE_SCHEMA), "label", "score"
    ).first().auc == pytest.approx(expected)
    _, _, fpr, tpr = map(
        np.array,
        zip(
            *collect_sorted_tuples(
                compute_roc_curve(frame(rows, SCORE_SCHEMA), "label", "score")
            )
        ),
    )
    assert (np.diff(fpr) >= 0).all() and (np.diff(tpr) >= 0).all()
    assert np.diff(fpr) @ (tpr[1:] + tpr[:-1]) / 2 == pytest.approx(expected)


def test_auc_matches_mllib(hard_to_sketch):
    no_ties_df = hard_to_sketch.where("model = 0")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(no_ties_df)
    assert roc_auc(no_ties_df, "label", "score").first().auc == pytest.approx(
        expected, abs=1e-9
    )


def test_approx_auc_is_within_error_bound(hard_to_sketch):
    exact_rows = collect_sorted_tuples(
        roc_auc(hard_to_sketch, "label", "score", ["model"]).drop("no_skill_auc")
    )
    approx_rows = collect_sorted_tuples(
        approx_roc_auc(hard_to_sketch, "label", "score", ["model"])
    )
    assert approx_rows == [pytest.approx(row, abs=0.001) for row in exact_rows]


def test_approx_roc_curves_are_close_to_exact(hard_to_sketch):
    exact_pdf = (
        compute_roc_curve(hard_to_sketch, "label", "score", ["model"])
        .toPandas()
        .sort_values("point_no")
    )
    approx_pdf = approx_roc_curve(
        hard_to_sketch, "label", "score", ["model"]
    ).toPandas()
    for model, exact_curve in exact_pdf.groupby("model"):
        assert_roc_curve_close(approx_pdf[approx_pdf.model == model], exact_curve)
