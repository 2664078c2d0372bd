"""Encode categorical values using a fitted list of categories.

Encodings are arrays rather than one column per category. This keeps the expression size independent of
the number of categories, and avoids column name collisions between categories that differ only in case.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, coalesce, lit, when
from pyspark.sql.types import StructField

from twofold.functions.columns import array_literal, column
from twofold.functions.missing import nan_to_null


def one_hot_array(
    value: str | Column, categories: Sequence[str], element_type: str = "int"
) -> Column:
    """One-hot encode a value as an array. Null and unseen values encode to all zeros.

    Each encoding is a slice of a constant array with a single 1, so a row costs one lookup and one copy.
    """
    n_categories = len(categories)
    template = array_literal(
        [0] * n_categories + [1] + [0] * n_categories, element_type
    )
    return F.slice(
        template, n_categories + 2 - _category_index(value, categories), n_categories
    )


def is_unseen(value: str | Column, categories: Sequence[str]) -> Column:
    """Return whether the value is non-null and not in ``categories``."""
    return column(value).isNotNull() & (_category_index(value, categories) == 0)


def class_code(value: str | Column, classes: Sequence[str]) -> Column:
    """Binarize a class label as a 0/1 array, preserving nulls.

    Up to two classes use a single element, which is 1 for the second class. More classes are one-hot encoded.
    """
    if len(classes) > 2:
        encoded = one_hot_array(value, classes)
    else:
        encoded = array((_category_index(value, classes) == 2).cast("int"))
    return when(column(value).isNotNull(), encoded)


def yes_no_flag(value: str | Column) -> Column:
    """Map ``Yes`` to 1 and ``No`` to 0 by exact match, and anything else to null."""
    text = column(value)
    return when(text == "Yes", 1).when(text == "No", 0)


def cast_to_string(field: StructField, fill_value: str = "nan") -> Column:
    """Cast the field to string, filling missing values so that they form their own class."""
    return coalesce(nan_to_null(field).cast("string"), lit(fill_value))


def _category_index(value: str | Column, categories: Sequence[str]) -> Column:
    """Return the 1-based index of the value in ``categories``, or 0 if it is null or not found."""
    index = array_position(
        array_literal(categories, "string"), column(value).cast("string")
    )
    return coalesce(index.cast("int"), lit(0))
