"""A random forest for binary classification, trained level by level from histograms aggregated with Spark."""

from twofold.models.forest.estimator import Forest, ForestModel
from twofold.models.forest.training import ForestSettings

__all__ = ["Forest", "ForestModel", "ForestSettings"]
