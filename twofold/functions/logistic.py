"""Convert logits and scores to probabilities, classes and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when

from twofold.functions.columns import column

DECISION_THRESHOLD = 0.5
ALERT_THRESHOLD = 0.8


def sigmoid(logit: str | Column) -> Column:
    """Compute the probability of class 1. The argument to ``exp`` is never positive, so it cannot overflow."""
    z = column(logit)
    exp_neg_abs = exp(-F.abs(z))
    return when(z >= 0, 1.0).otherwise(exp_neg_abs) / (1 + exp_neg_abs)


def apply_threshold(
    score: str | Column, threshold: float = DECISION_THRESHOLD, inclusive: bool = False
) -> Column:
    """Return 1 if the score exceeds the threshold (or equals it, if ``inclusive``), else 0. Nulls are preserved."""
    return (
        column(score) >= threshold if inclusive else column(score) > threshold
    ).cast("int")


def logit_to_class(logit: str | Column) -> Column:
    """Return 1 for a positive logit, else 0. Uses the sign because a tiny logit's probability rounds to 0.5."""
    return apply_threshold(logit, 0.0)


def cross_entropy(label: str | Column, logit: str | Column) -> Column:
    """Compute per-row binary cross-entropy, or null if the label is not 0 or 1.

    The result stays finite for very large logits and keeps its relative accuracy for very small losses.
    """
    y, z = column(label), column(logit)
    neg_margin = when(y == 1, -z).when(y == 0, z)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
