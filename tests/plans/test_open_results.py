"""Check result invariants for queries that involve randomness, approximation or model training."""

import math

import numpy as np
import pytest

from tests.support.results import (
    assert_roc_curve_close,
    assert_same_rows,
    pairwise_auc,
    run_sql,
    collect_sorted_tuples,
)
from twofold.plans import (
    features,
    features_sql,
    heads,
    heads_sql,
    profiles,
    rain,
    scores,
    scores_sql,
    sentiment,
    sentiment_sql,
    splits,
    streams,
)


def table(data_dir, sql):
    return run_sql(data_dir, sql).to_pandas()


def test_prepared_table_has_expected_rows_and_test_fraction(spark, data_dir):
    prepared_df = features.weather_prepare_table(spark, data_dir)
    assert_same_rows(
        prepared_df.drop("split").toArrow(),
        run_sql(data_dir, features_sql.PREPARED_ROWS),
    )
    assert prepared_df.where("split = 'test'").count() == math.ceil(
        3 * prepared_df.count() / 10
    )


def test_splits_cover_every_id(spark, data_dir):
    history_ids = set(table(data_dir, "SELECT obs_id FROM weather_obs").obs_id)
    feed_ids = set(table(data_dir, "SELECT obs_id FROM weather_feed").obs_id)
    exact_pdf = splits.weather_train_test_split(spark, data_dir).toPandas()
    assert sorted(exact_pdf.obs_id) == sorted(history_ids)
    assert (exact_pdf.split == "test").sum() == math.ceil(3 * len(history_ids) / 10)
    stable_pdf = splits.weather_stable_split(spark, data_dir).toPandas()
    assert sorted(stable_pdf.obs_id) == sorted([*history_ids, *feed_ids])
    assert (stable_pdf.groupby("obs_id").split.nunique() == 1).all()


def test_each_epoch_includes_every_training_sentence_once(spark, data_dir):
    train_ids = table(
        data_dir, "FROM review_sentences WHERE split = 'train' AND label IN (0, 1)"
    ).sentence_id
    epochs = splits.sentence_epoch_shuffle(spark, data_dir).toPandas().groupby("epoch")
    assert list(epochs.groups) == [0, 1]
    for _, epoch_pdf in epochs:
        assert (sorted(epoch_pdf.sentence_id), sorted(epoch_pdf.place)) == (
            sorted(train_ids),
            list(range(len(train_ids))),
        )


def test_approx_profiles_are_within_error_bounds(spark, data_dir):
    history_pdf = table(data_dir, "FROM weather_obs")
    for row in profiles.weather_distinct_counts_approx(spark, data_dir).collect():
        assert row.non_missing == history_pdf[row.column_name].count()
        assert row.approx_distinct == pytest.approx(
            history_pdf[row.column_name].nunique(), rel=0.05
        )
    for row in profiles.weather_describe_approx(spark, data_dir).collect():
        values = history_pdf[row.column_name][np.isfinite]
        assert row.n_values == len(values)
        for quantile, estimate in {0.25: row.q25, 0.5: row.q50, 0.75: row.q75}.items():
            assert (estimate is None) == values.empty
            assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approx_auc_and_roc_curves_are_close_to_exact(spark, data_dir):
    exact_auc = run_sql(
        data_dir,
        f"SELECT * EXCLUDE (no_skill_auc) FROM ({scores_sql.ROC_AREAS}) ORDER BY ALL",
    )
    expected = [
        pytest.approx(tuple(row.values()), abs=0.001) for row in exact_auc.to_pylist()
    ]
    assert (
        collect_sorted_tuples(scores.score_roc_auc_approx(spark, data_dir)) == expected
    )

    exact_pdf = table(
        data_dir,
        f"FROM ({scores_sql.ROC_CURVES}) WHERE curve = 'model' ORDER BY point_no",
    )
    approx_pdf = scores.score_roc_curve_approx(spark, data_dir).toPandas()
    assert set(approx_pdf.model_name) == set(exact_pdf.model_name)
    for model_name, exact_curve in exact_pdf.groupby("model_name"):
        assert_roc_curve_close(
            approx_pdf[approx_pdf.model_name == model_name], exact_curve
        )


def test_random_forest_generalizes_to_test_split(spark, medium_dir):
    scored_pdf = rain.rain_forest_train_predict(spark, medium_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert len(scored_pdf) == len(run_sql(medium_dir, features_sql.PREPARED_ROWS))
    assert (
        pairwise_auc(test_pdf.label, test_pdf.probability) >= 0.83
        and (test_pdf.label == test_pdf.prediction).mean() >= 0.8
    )

    n_rows = len(run_sql(medium_dir, "FROM weather_obs"))
    assert collect_sorted_tuples(rain.rain_job_resume(spark, medium_dir)) == [
        ("encode", 1, n_rows, None),
        (
            "evaluate",
            2,
            len(test_pdf),
            pytest.approx(pairwise_auc(test_pdf.label, test_pdf.probability), abs=1e-4),
        ),
        ("load", 1, n_rows, None),
        ("prune", 1, n_rows, None),
        ("split", 2, len(scored_pdf), None),
        ("train", 2, len(scored_pdf) - len(test_pdf), None),
    ]


def test_cross_validation_holds_out_every_row_once(spark, medium_dir):
    folds_pdf = rain.rain_cross_validate(spark, medium_dir).toPandas()
    prepared_pdf = table(medium_dir, features_sql.PREPARED_ROWS)
    assert sorted(folds_pdf.fold) == [0, 1, 2]
    assert (folds_pdf.train_rows + folds_pdf.held_out_rows == len(prepared_pdf)).all()
    assert (
        folds_pdf.held_out_positives.sum() == prepared_pdf.label.sum()
        and np.ptp(folds_pdf.held_out_positives) <= 1
    )
    assert folds_pdf.accuracy.mean() >= 0.8


def test_batch_feed_scoring_meets_auc_threshold_and_matches_streaming(
    spark, medium_dir
):
    batch_df = rain.rain_score_saved_model(spark, medium_dir)
    labels_pdf = table(
        medium_dir, "SELECT DISTINCT delivery_id, rain_tomorrow FROM weather_feed"
    )
    joined_pdf = (
        batch_df.toPandas()
        .merge(table(medium_dir, features_sql.DELIVERY_FEATURES), how="outer")
        .merge(labels_pdf)
    )
    assert (joined_pdf.scorable == joined_pdf.features.notna()).all() and (
        joined_pdf.scorable == joined_pdf.prediction.notna()
    ).all()
    labelled_pdf = joined_pdf[
        joined_pdf.scorable & joined_pdf.rain_tomorrow.isin(["Yes", "No"])
    ]
    assert (
        pairwise_auc(labelled_pdf.rain_tomorrow == "Yes", labelled_pdf.probability)
        >= 0.78
    )

    latest_ids = set(table(medium_dir, features_sql.LATEST_DELIVERIES).delivery_id)
    streamed_df = streams.stream_rain_scoring(spark, medium_dir).select(
        *batch_df.columns
    )
    assert collect_sorted_tuples(streamed_df) == [
        row for row in collect_sorted_tuples(batch_df) if row[0] in latest_ids
    ]


def test_streaming_sentiment_scoring_uses_validation_sequence_length(spark, data_dir):
    validation_cte = "WITH review_sentences AS (SELECT * REPLACE ('val' AS split) FROM main.review_sentences)"
    predictions_sql = (
        f"SELECT * EXCLUDE (split) FROM ({sentiment_sql.CORPUS_PREDICTIONS})"
    )
    expected = run_sql(data_dir, f"{validation_cte} {predictions_sql}")
    assert_same_rows(
        streams.stream_sentiment_scoring(spark, data_dir).toArrow(), expected
    )


def test_head_training_matches_numpy_adam_reference(spark, data_dir):
    pooled_pdf = table(
        data_dir,
        f"FROM ({heads_sql.POOLED_STATES}) WHERE vector IS NOT NULL AND label IN (0, 1)",
    )
    base_checkpoint = table(
        data_dir, "FROM encoder_checkpoints WHERE model_name = 'base'"
    ).iloc[0]
    x = np.column_stack([np.stack(pooled_pdf.vector), np.ones(len(pooled_pdf))])
    y = pooled_pdf.label.to_numpy()
    train_mask = (pooled_pdf.split == "train").to_numpy()
    val_mask = (pooled_pdf.split == "val").to_numpy()

    def compute_gradient(weights):
        return (
            (1 / (1 + np.exp(-x[train_mask] @ weights)) - y[train_mask])
            @ x[train_mask]
            / train_mask.sum()
        )

    def compute_metrics(weights):
        losses = np.logaddexp(0, x @ weights) - x @ weights * y
        return (
            losses[train_mask].mean(),
            losses[val_mask].mean(),
            ((x @ weights > 0) == y)[val_mask].mean(),
        )

    weight_history = [
        np.append(base_checkpoint.head_weights, base_checkpoint.head_bias).astype(float)
    ]
    first_moment = 0
    second_moment = 0
    for step in range(1, 21):
        first_moment = 0.9 * first_moment + 0.1 * compute_gradient(weight_history[-1])
        second_moment = (
            0.999 * second_moment + 0.001 * compute_gradient(weight_history[-1]) ** 2
        )
        weight_history.append(
            weight_history[-1]
            - 0.1
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    metrics = np.array([compute_metrics(weights) for weights in weight_history[1:]])
    improved = metrics[:, 2] > np.maximum.accumulate([0, *metrics[:-1, 2]])

    actual = collect_sorted_tuples(heads.head_train_full_batch(spark, data_dir))
    np.testing.assert_allclose(
        actual, np.column_stack([range(20), metrics, improved]), rtol=1e-9
    )
    actual = collect_sorted_tuples(heads.head_training_resume(spark, data_dir))
    np.testing.assert_allclose(
        actual,
        np.column_stack([range(17), weight_history[8], weight_history[20]]),
        rtol=1e-9,
    )
    _, converged_weights, losses, counts = map(
        np.array, zip(*collect_sorted_tuples(heads.head_fit_converged(spark, data_dir)))
    )
    assert abs(compute_gradient(converged_weights)).max() < 1e-6
    assert (list(losses), set(counts)) == (
        pytest.approx([compute_metrics(converged_weights)[0]] * 17),
        {train_mask.sum()},
    )


def test_sentiment_training_job_meets_validation_thresholds(spark, medium_dir):
    first_epoch, last_epoch = (
        sentiment.sentiment_training_job(spark, medium_dir).orderBy("epoch").collect()
    )
    assert (
        last_epoch.val_accuracy >= 0.8
        and last_epoch.val_loss <= last_epoch.val_batches / 2
    )
    assert first_epoch.improved and last_epoch.improved == (
        last_epoch.val_accuracy > first_epoch.val_accuracy
    )
    assert last_epoch.best_accuracy == max(
        first_epoch.val_accuracy, last_epoch.val_accuracy
    )


def test_supported_encoders_meet_validation_thresholds_and_best_is_flagged(
    spark, medium_dir
):
    results_pdf = (
        sentiment.sentiment_compare_encoders(spark, medium_dir)
        .orderBy("model_name")
        .toPandas()
    )
    baseline_pdf = table(
        medium_dir,
        f"FROM ({sentiment_sql.CHECKPOINT_VALIDATION}) WHERE supported ORDER BY model_name",
    )
    assert list(results_pdf.start_val_loss) == pytest.approx(
        list(baseline_pdf.row_loss)
    )
    assert (results_pdf.val_loss <= 0.55).all() and (
        results_pdf.val_accuracy >= 0.78
    ).all()
    assert list(results_pdf.index[results_pdf.best]) == [
        results_pdf.val_accuracy.idxmax()
    ]


def test_finetuning_reduces_loss_every_epoch(spark, data_dir):
    first_epoch, last_epoch = (
        sentiment.sentiment_finetune_all_weights(spark, data_dir)
        .orderBy("epoch")
        .collect()
    )
    assert (
        last_epoch.train_loss
        < first_epoch.train_loss
        < first_epoch.start_loss
        == last_epoch.start_loss
    )
    assert last_epoch.changed_tokens > 0
