"""Binary classification metrics as aggregate expressions, for any batch or streaming ``agg``.

The positive class is 1, and a ratio with a zero denominator evaluates to 0. Metrics in the same ``agg``
share their counts, because Spark computes identical aggregates once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import avg, coalesce, count_if, lit, try_divide

from twofold.functions.columns import column
from twofold.functions.logistic import cross_entropy, logit_to_class
from twofold.functions.missing import is_finite

# The cells of the confusion matrix, as (label, prediction).
_OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}


def is_labelled(label: str | Column = "label") -> Column:
    """Return whether the label is 0 or 1."""
    return column(label).isin(0, 1)


def is_evaluable(label: str | Column, score: str | Column) -> Column:
    """Return whether a row is valid for evaluation: its label is 0 or 1 and its score or logit is finite."""
    return is_labelled(label) & is_finite(score)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def confusion_counts(label: str | Column, prediction: str | Column) -> list[Column]:
    """Return the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""
    return [
        _count_outcome(outcome, label, prediction).alias(outcome)
        for outcome in _OUTCOMES
    ]


def accuracy(label: str | Column, prediction: str | Column) -> Column:
    """Compute the fraction of correct predictions, or null for empty input."""
    return avg((column(label) == column(prediction)).cast("double"))


def precision(label: str | Column, prediction: str | Column) -> Column:
    """Compute the fraction of predicted positives that are true positives."""
    return share(_count_outcome("tp", label, prediction), _count_positives(prediction))


def recall(label: str | Column, prediction: str | Column) -> Column:
    """Compute the fraction of actual positives that were predicted positive."""
    return share(_count_outcome("tp", label, prediction), _count_positives(label))


def f1(label: str | Column, prediction: str | Column) -> Column:
    """Compute the F1 score of the positive class, not the class-weighted score that MLlib calls ``f1``."""
    return share(
        2 * _count_outcome("tp", label, prediction),
        _count_positives(label) + _count_positives(prediction),
    )


def logit_accuracy(label: str | Column, logit: str | Column) -> Column:
    """Compute accuracy from raw logits. A logit of exactly 0 predicts class 0."""
    return accuracy(label, logit_to_class(logit))


def bce_loss(label: str | Column, logit: str | Column) -> Column:
    """Compute the mean binary cross-entropy from raw logits."""
    return avg(cross_entropy(label, logit))


def _count_outcome(
    outcome: str, label: str | Column, prediction: str | Column
) -> Column:
    actual, predicted = _OUTCOMES[outcome]
    return count_if((column(label) == actual) & (column(prediction) == predicted))


def _count_positives(classes: str | Column) -> Column:
    return count_if(column(classes) == 1)
