"""Train, save and evaluate a random forest on a raw table."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, when

from twofold.cluster import run_concurrently, create_local_dataframe
from twofold.jobs.run import JobRun
from twofold.models.forest import ForestSettings
from twofold.models.preparation import (
    ColumnRoles,
    TablePreparation,
    TablePreparationModel,
)
from twofold.models.tabular import (
    TabularModel,
    cross_val_predict,
    fit_pipeline,
    load_model,
)
from twofold.operators.curves import no_skill_baseline, pr_curve, roc_auc
from twofold.operators.metrics import classification_report
from twofold.operators.profiling import (
    SPARSE_THRESHOLD,
    describe,
    build_missing_report,
    rank_missing,
)
from twofold.operators.sampling import N_FOLDS, TEST_SIZE, train_test_split
from twofold.sources.tables import Record, read_split


@dataclass(frozen=True)
class TabularSettings:
    """Settings for sparse column removal, the train/test split, cross-validation and the random forest."""

    sparse_threshold: float = SPARSE_THRESHOLD
    test_size: float = TEST_SIZE
    split_seed: int = 0
    n_folds: int = N_FOLDS
    forest: ForestSettings = field(default_factory=ForestSettings)


def tabular_classification(
    run: JobRun, raw_df: DataFrame, roles: ColumnRoles, settings: TabularSettings
) -> DataFrame:
    """Profile, prepare, train, cross-validate and evaluate, then return the ``evaluation_report``.

    Writes ``summary``, ``missing_values``, ``preparation``, ``prepared``, ``model``, ``fold_predictions``,
    ``predictions``, ``roc_curves``, ``pr_curve`` and ``report`` to the run's folder. Independent stages
    run concurrently.
    """
    spark, id_col = raw_df.sparkSession, roles.id_col
    prediction_columns = [id_col, "label", "probability", "prediction"]

    def fit_preprocessor(folder: str) -> Record:
        fitted = TablePreparation(roles, settings.sparse_threshold).fit(raw_df)
        fitted.save(folder)
        return {"feature_names": fitted.feature_names}

    preprocessor = TablePreparationModel.load(
        run.stage("preparation", fit_preprocessor).folder
    )
    labelled = preprocessor.labelled_rows(preprocessor.encode(raw_df))
    prepared = run.splits(
        "prepared",
        lambda: train_test_split(
            labelled, id_col, settings.test_size, settings.split_seed
        ),
    )

    def fit_model(folder: str) -> None:
        classifier = fit_pipeline(
            read_split(spark, run.path("prepared"), "train"), id_col, settings.forest
        )
        TabularModel(preprocessor, classifier).save(folder)

    def predict_folds() -> DataFrame:
        scored = cross_val_predict(prepared, id_col, settings.forest, settings.n_folds)
        return scored.select(
            *prediction_columns, format_string("fold_%d", "fold").alias("scope")
        )

    fold_predictions, *_ = run_concurrently(
        spark,
        [
            lambda: run.table("fold_predictions", predict_folds),
            lambda: run.stage("model", fit_model),
            lambda: run.table("summary", lambda: describe(raw_df, roles.numeric)),
            lambda: run.table(
                "missing_values",
                lambda: rank_missing(build_missing_report(raw_df.drop(id_col))),
            ),
        ],
    )

    def predict_all() -> DataFrame:
        scored = load_model(spark, run.path("model")).classifier.transform(prepared)
        return scored.select(
            *prediction_columns, col("split").alias("scope")
        ).unionByName(fold_predictions)

    predictions = run.table("predictions", predict_all, ["scope"])
    train, test = (
        predictions.where(col("scope") == scope) for scope in ("train", "test")
    )
    report, *_ = run_concurrently(
        spark,
        [
            lambda: run.table(
                "report", lambda: evaluation_report(predictions, settings.n_folds)
            ),
            lambda: run.table(
                "roc_curves", lambda: no_skill_baseline(test, "label", "probability")
            ),
            lambda: run.table(
                "pr_curve", lambda: pr_curve(train, "label", "probability")
            ),
        ],
    )
    return report


def evaluation_report(predictions: DataFrame, n_folds: int) -> DataFrame:
    """Compute ``n_rows`` and ``value`` per ``scope`` and ``metric`` from the saved predictions of all scopes."""
    metrics_by_scope = {
        "train": ["accuracy", "precision_at_cut"],
        "test": ["accuracy", "f1", "roc_auc", "no_skill_auc"],
        **{f"fold_{fold}": ["accuracy"] for fold in range(n_folds)},
    }
    rows = [
        {"scope": scope, "metric": metric}
        for scope, metrics in metrics_by_scope.items()
        for metric in metrics
    ]
    threshold_metrics = classification_report(
        predictions, "label", "probability", ["scope"]
    )
    auc_metrics = roc_auc(
        predictions.where(col("scope") == "test"), "label", "probability", ["scope"]
    )
    metric_cols = {
        "accuracy": "accuracy",
        "precision_at_cut": "alert_precision",
        "f1": "f1",
        "roc_auc": "auc",
        "no_skill_auc": "no_skill_auc",
    }
    value = coalesce(
        *[
            when(col("metric") == metric, col(source))
            for metric, source in metric_cols.items()
        ]
    )
    return (
        create_local_dataframe(
            predictions.sparkSession, rows, "scope string, metric string"
        )
        .join(threshold_metrics, "scope", "left")
        .join(auc_metrics, "scope", "left")
        .select(
            "scope",
            "metric",
            coalesce("n_rows", lit(0)).alias("n_rows"),
            value.alias("value"),
        )
    )
