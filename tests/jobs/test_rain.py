import numpy as np
import pytest

from tests.support.results import assert_same_rows, pairwise_auc, collect_sorted_tuples
from twofold.jobs.rain import (
    run_forecast_job,
    run_staged_training,
    store_prepared,
    train_model,
)
from twofold.jobs.tabular import TabularSettings
from twofold.models.forest import ForestSettings
from twofold.sources.catalog import load_table, table_path
from twofold.sources.tables import (
    get_current_version,
    read_split,
    read_table,
    read_version,
)

FAST_SETTINGS = TabularSettings(forest=ForestSettings(num_trees=10, max_depth=3))


@pytest.fixture(scope="module")
def output(spark, medium_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("rain"))
    run_forecast_job(spark, table_path(medium_dir, "weather_csv_lines"), output_dir)
    return output_dir


def test_report_metrics_match_stored_predictions(spark, output):
    scopes = dict(
        list(read_table(spark, f"{output}/predictions").toPandas().groupby("scope"))
    )
    train, test = scopes["train"], scopes["test"]
    expected = {
        (scope, "accuracy"): (pdf.label == (pdf.probability > 0.5)).mean()
        for scope, pdf in scopes.items()
    }
    expected["train", "precision_at_cut"] = train.label[train.probability >= 0.8].mean()
    expected["test", "f1"] = (
        2 * (test.label @ test.prediction) / (test.label.sum() + test.prediction.sum())
    )
    expected["test", "roc_auc"] = pairwise_auc(test.label, test.probability)
    expected["test", "no_skill_auc"] = 0.5

    report = collect_sorted_tuples(read_table(spark, f"{output}/report"))
    assert len(report) == 9
    assert report == [
        (*key, len(scopes[key[0]]), pytest.approx(value))
        for key, value in sorted(expected.items())
    ]
    assert expected["test", "roc_auc"] >= 0.83 and expected["test", "accuracy"] >= 0.8
    assert np.mean([expected[f"fold_{fold}", "accuracy"] for fold in range(3)]) >= 0.8
    assert sum(len(scopes[f"fold_{fold}"]) for fold in range(3)) == len(train) + len(
        test
    )


def test_store_prepared_overwrites_tables_and_records_feature_names(
    spark, small_dir, tmp_path
):
    history_df = load_table(spark, small_dir, "weather_obs")
    path = str(tmp_path)
    _, first_df = store_prepared(history_df, path)
    _, second_df = store_prepared(history_df.orderBy("max_temp"), path)
    assert (
        collect_sorted_tuples(read_table(spark, path))
        == collect_sorted_tuples(first_df)
        == collect_sorted_tuples(second_df)
    )
    feature_names = get_current_version(spark, path).record["feature_names"]
    assert feature_names[0] == "min_temp" and len(feature_names) == len(
        read_split(spark, path, "test").first().features
    )
    with pytest.raises(ValueError, match="location"):
        store_prepared(history_df.drop("location"), path)


def test_held_out_rows_do_not_leak_into_scaler_or_forest(spark, small_dir, tmp_path):
    history_df = load_table(spark, small_dir, "weather_obs")
    model = train_model(history_df, f"{tmp_path}/a", FAST_SETTINGS)
    test_ids_df = read_split(spark, f"{tmp_path}/a/prepared", "test").selectExpr(
        "obs_id", "1e6 AS shift"
    )
    joined_df = history_df.join(test_ids_df, "obs_id", "left").na.fill({"shift": 0})
    perturbed_model = train_model(
        joined_df.withColumn("min_temp", joined_df.min_temp + joined_df.shift),
        f"{tmp_path}/b",
        FAST_SETTINGS,
    )
    for stage, perturbed_stage in zip(
        model.classifier.stages, perturbed_model.classifier.stages
    ):
        for name, values in stage.learned.items():
            np.testing.assert_allclose(perturbed_stage.learned[name], values, atol=1e-9)


def test_run_resumed_after_mid_stage_failure_matches_uninterrupted_run(
    spark, small_dir, tmp_path
):
    def interrupt(split):
        raise InterruptedError(split)

    history_path = table_path(small_dir, "weather_obs")
    with pytest.raises(InterruptedError, match="train"):
        run_staged_training(
            spark,
            history_path,
            f"{tmp_path}/staged",
            FAST_SETTINGS,
            on_split_written=interrupt,
        )
    assert list(tmp_path.glob("staged/split/*/*/*.parquet"))
    stages = run_staged_training(
        spark, history_path, f"{tmp_path}/staged", FAST_SETTINGS
    )

    assert [version.record["attempt"] for version in stages.values()] == [
        1,
        1,
        1,
        2,
        2,
        2,
    ]
    _, expected_df = store_prepared(
        spark.read.parquet(history_path), f"{tmp_path}/unbroken"
    )
    assert_same_rows(
        read_version(spark, stages["split"]).toArrow(), expected_df.toArrow()
    )
