"""Pipeline stage that standardises feature vectors.

MLlib's ``StandardScaler`` divides by the sample standard deviation and zeroes constant features. This scaler
divides by the population standard deviation, or by 1 for a constant feature.
"""

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, transform

from twofold.functions.columns import array_literal
from twofold.models.stage import FittedStage
from twofold.operators.scaling import moment_aggregates, with_scale


class FeatureScaler(Estimator):
    """Estimator that computes the mean and scale of each element of ``features`` in a single pass."""

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        stats_df = with_scale(
            dataset.select(posexplode("features"))
            .groupBy("pos")
            .agg(*moment_aggregates(col("col")))
        )
        stats = sorted(stats_df.select("pos", "mean", "scale").collect())
        return FeatureScalerModel(
            means=[row.mean for row in stats], scales=[row.scale for row in stats]
        )


class FeatureScalerModel(FittedStage):
    """Replaces ``features`` with standardised values, preserving nulls."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means, scales = (
            array_literal(self.learned[name], "double") for name in ("means", "scales")
        )
        return dataset.withColumn(
            "features", transform("features", lambda x, i: (x - means[i]) / scales[i])
        )
