"""Check physical plans for the properties that keep queries fast on large tables."""

import re

import pytest

from twofold.plans import features, landing, logits, profiles, scores, sentences, splits


@pytest.fixture
def plan_of(spark, small_dir, session_settings, capsys):
    """Return a function that explains a query as if its tables had many input splits and were too large to broadcast."""
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    def explain(query):
        query(spark, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "query",
    [
        landing.weather_csv_validate,
        features.weather_one_hot,
        features.weather_drop_incomplete_rows,
        splits.weather_train_test_split,
        splits.weather_stratified_folds,
        sentences.sentence_words,
        sentences.sentence_encode_per_checkpoint,
    ],
)
def test_row_level_queries_avoid_shuffles_and_non_arrow_udfs(plan_of, query):
    assert not {"Exchange", "BatchEvalPython"} & set(
        parse_plan_operators(plan_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [
        scores.score_roc_auc,
        scores.score_roc_curve,
        scores.score_pr_curve,
        scores.score_metrics_by_location,
        profiles.weather_profile_by_location,
        profiles.weather_distinct_locations,
        splits.sentence_epoch_shuffle,
        sentences.sentence_validation_batches,
    ],
)
def test_windows_run_inside_slices_or_over_slice_summaries(plan_of, query):
    plan = plan_of(query)
    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all(
        "_slice" in window or "_range" in window for window in windows
    )
    assert not {
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BroadcastExchange",
    } & set(parse_plan_operators(plan))


def test_last_batch_lookup_uses_partial_top_k_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 31, Partial", plan_of(logits.logit_batched_evaluation)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(scores.score_pr_curve)
    assert (
        "EqualTo(split,train)" in plan
        and "location" not in plan
        and "scored_at" not in plan
    )


def test_expensive_text_expressions_are_evaluated_once(plan_of):
    assert plan_of(landing.weather_csv_validate).count("regexp_extract_all(") == 1
    assert plan_of(sentences.sentence_encode_words).count("regexp_extract_all(") == 1
    assert (
        parse_plan_operators(plan_of(sentences.sentence_length_report)).count(
            "ArrowEvalPython"
        )
        == 1
    )
