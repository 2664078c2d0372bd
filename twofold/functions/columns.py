"""Helpers for referencing columns and embedding fitted values in a query plan."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, call_function, col, explode, from_json, lit
from pyspark.sql.types import NumericType


def quote_identifier(name: str) -> str:
    """Quote a column name as an SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str | Column) -> Column:
    """Return the column with exactly this name. A Column is returned unchanged."""
    return name if isinstance(name, Column) else col(quote_identifier(name))


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing any required columns that are missing from ``df``."""
    available_columns = df.columns
    missing_columns = [name for name in names if name not in available_columns]
    if missing_columns:
        raise ValueError(
            f"columns {missing_columns} are absent; the table has {available_columns}"
        )


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a constant array. Unlike ``F.lit(list)``, it costs one JVM call and one plan node at any length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap an expensive expression so that downstream filters and projections reuse its result.

    Catalyst pushes a filter below a projection by inlining the projected expression at every use.
    It never does so through a generator, so the expression is wrapped in a one-element ``explode``.
    """
    return explode(array(expr))


def integer_divide(dividend: Column, divisor: int | Column) -> Column:
    """Perform exact integer division, avoiding the conversion to double in ``floor(a / b)``."""
    return call_function("div", dividend, lit(divisor))
