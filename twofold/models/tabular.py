"""Fit, cross-validate, save and apply the feature scaler and random forest pipeline."""

import functools
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from twofold.cluster import run_concurrently, repartition_small_scan
from twofold.functions.classification import accuracy
from twofold.functions.columns import column
from twofold.models.feature_profile import FeatureProfile
from twofold.models.forest import Forest, ForestModel, ForestSettings
from twofold.models.preparation import TablePreparationModel
from twofold.models.scaler import FeatureScalerModel
from twofold.operators.sampling import N_FOLDS, assign_stratified_folds
from twofold.sources.tables import get_current_version, publish_version, write_table
from twofold.sources.workspace import new_workspace_path


@dataclass(frozen=True)
class TabularModel:
    """The fitted stages needed to score raw rows: column selection, category encoding, scaler and forest."""

    preparation: TablePreparationModel
    classifier: PipelineModel

    @classmethod
    def load(cls, model_dir: str) -> "TabularModel":
        stages = [
            FeatureScalerModel.load(f"{model_dir}/scaler"),
            ForestModel.load(f"{model_dir}/forest"),
        ]
        return cls(
            TablePreparationModel.load(f"{model_dir}/preparation"),
            PipelineModel(stages),
        )

    def save(self, model_dir: str) -> None:
        for name, stage in zip(
            ("preparation", "scaler", "forest"),
            (self.preparation, *self.classifier.stages),
        ):
            stage.save(f"{model_dir}/{name}")

    def score(self, raw_df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``probability`` and ``prediction``; the last two are null unless a row is scorable."""
        scored_df = self.classifier.transform(self.preparation.transform(raw_df))
        is_scorable = col("probability").isNotNull().alias("scorable")
        return scored_df.select(
            *map(column, raw_df.columns), is_scorable, "probability", "prediction"
        )


def fit_pipeline(
    train_df: DataFrame, id_col: str, settings: ForestSettings
) -> PipelineModel:
    """Fit the scaler and forest as a pipeline whose ``transform`` adds ``probability`` and ``prediction``.

    Equivalent to a ``Pipeline`` of the two estimators, but scans the data only twice: for profiling and for binning.
    """
    profile = FeatureProfile.of(train_df, settings.max_bins)
    scaler = FeatureScalerModel(means=profile.means, scales=profile.scales)
    return PipelineModel(
        [
            scaler,
            Forest(id_col, settings, profile.standardized()).fit(
                scaler.transform(train_df)
            ),
        ]
    )


def save_model(spark: SparkSession, model: TabularModel, path: str) -> None:
    """Publish the model as the latest version at ``path``."""
    publish_version(spark, path, model.save)


def load_model(spark: SparkSession, path: str) -> TabularModel:
    """Load the latest model version from ``path``."""
    return TabularModel.load(get_current_version(spark, path).folder)


def score_saved_model(raw_df: DataFrame, path: str) -> DataFrame:
    """Score raw rows with a previously saved model, without refitting."""
    return load_model(raw_df.sparkSession, path).score(raw_df)


def cross_val_predict(
    prepared_df: DataFrame, id_col: str, settings: ForestSettings, k: int = N_FOLDS
) -> DataFrame:
    """Return out-of-fold predictions, fitting both the scaler and the forest on the other stratified folds.

    The data is written once, partitioned by fold, and the per-fold models are fitted concurrently.
    """
    spark = prepared_df.sparkSession
    assigned_df = assign_stratified_folds(
        prepared_df.select(id_col, "features", "label"), "label", id_col, k
    )
    folds_df = write_table(assigned_df, new_workspace_path(spark, "folds"), ["fold"])

    def fit_and_score_fold(fold: int) -> DataFrame:
        model = fit_pipeline(folds_df.where(col("fold") != fold), id_col, settings)
        return model.transform(
            repartition_small_scan(folds_df.where(col("fold") == fold), id_col)
        ).drop("features")

    scored_dfs = run_concurrently(
        spark, [functools.partial(fit_and_score_fold, fold) for fold in range(k)]
    )
    return functools.reduce(DataFrame.unionByName, scored_dfs)


def cross_validate(
    prepared_df: DataFrame, id_col: str, settings: ForestSettings, k: int = N_FOLDS
) -> DataFrame:
    """Return ``train_rows``, ``held_out_rows``, ``held_out_positives`` and held-out ``accuracy`` per ``fold``."""
    metrics_df = (
        cross_val_predict(prepared_df, id_col, settings, k)
        .groupBy("fold")
        .agg(
            count("*").alias("held_out_rows"),
            count_if(col("label") == 1).alias("held_out_positives"),
            accuracy("label", "prediction").alias("accuracy"),
        )
    )
    train_rows = F.sum("held_out_rows").over(Window.partitionBy()) - col(
        "held_out_rows"
    )
    return metrics_df.select(
        "fold",
        train_rows.alias("train_rows"),
        "held_out_rows",
        "held_out_positives",
        "accuracy",
    )
