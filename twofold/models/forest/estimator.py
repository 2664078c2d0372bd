"""Spark ML pipeline stages for the random forest."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from twofold.cluster import BroadcastModel
from twofold.functions.logistic import apply_threshold
from twofold.models.arrays import to_matrix
from twofold.models.feature_profile import FeatureProfile
from twofold.models.forest.mllib import fit_mllib_forest, extract_trees
from twofold.models.forest.scoring import ForestScorer
from twofold.models.forest.training import ForestSettings, fit_forest
from twofold.models.forest.trees import Trees
from twofold.models.stage import FittedStage


class Forest(Estimator):
    """Fits a random forest to ``features`` and ``label``. Each row's id seeds its bootstrap weights."""

    def __init__(
        self,
        id_col: str,
        settings: ForestSettings,
        profile: FeatureProfile | None = None,
    ):
        super().__init__()
        self.id_col = id_col
        self.settings = settings
        self.profile = profile

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        if self.settings.use_mllib:
            trees = extract_trees(
                dataset.sparkSession, fit_mllib_forest(dataset, self.settings)
            )
        else:
            trees = fit_forest(dataset, self.id_col, self.settings, self.profile)
        return ForestModel(**vars(trees))


class ForestModel(FittedStage):
    """Adds the positive-class ``probability`` and a ``prediction``. Both are null where ``features`` is null.

    The trees are broadcast once and reused across DataFrames and micro-batches.
    """

    _shipped: tuple[SparkContext, BroadcastModel[Trees]] | None = None

    @property
    def trees(self) -> Trees:
        return Trees(**self.learned)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sc = dataset.sparkSession.sparkContext
        if self._shipped is None or self._shipped[0] is not sc:
            self._shipped = sc, BroadcastModel(dataset.sparkSession, self.trees)
        _, broadcast_trees = self._shipped

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = ForestScorer(broadcast_trees.load())
            for features in batches:
                null_mask = features.is_null().to_numpy(zero_copy_only=False)
                non_null = features.drop_null()
                scores = np.zeros(len(features))
                if len(non_null):
                    scores[~null_mask] = scorer.probabilities(
                        to_matrix(non_null, len(non_null[0]))
                    )
                yield pa.array(scores, mask=null_mask)

        scored_df = dataset.withColumn("probability", predict_probability("features"))
        return scored_df.withColumn("prediction", apply_threshold("probability"))
