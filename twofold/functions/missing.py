"""Helpers for handling missing and non-finite numbers.

Spark treats NaN as an ordinary value that sorts above infinity: ``count`` includes it and
``NaN > 0.5`` is true. Operators therefore pass their inputs through these functions first.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, when
from pyspark.sql.types import DoubleType, FloatType, StructField

from twofold.functions.columns import column


def is_finite(value: str | Column) -> Column:
    """Return false for NaN and infinite values, null for null, and true otherwise."""
    return F.abs(column(value)) < math.inf


def finite(value: str | Column) -> Column:
    """Cast the value to double, replacing non-finite values with null."""
    number = column(value).cast("double")
    return when(is_finite(number), number)


def nan_to_null(field: StructField) -> Column:
    """Replace NaN with null in a floating-point column. Columns of other types are returned unchanged."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nanvl(column(field.name), lit(None))
    return column(field.name)
