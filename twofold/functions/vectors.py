"""Expressions over vectors, which are stored as plain numeric arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, expr, forall, get, lit, size, when

from twofold.functions.columns import column, quote_identifier
from twofold.functions.missing import is_finite

_MAX_UNROLLED_WIDTH = 32


def cls_pool(hidden_states: str | Column, dim: int) -> Column:
    """Return the hidden state of the first (CLS) token as the embedding of the whole text.

    The result is null unless the vector has exactly ``dim`` elements, all of them finite.
    """
    cls_vector = get(column(hidden_states), 0)
    return when((size(cls_vector) == dim) & forall(cls_vector, is_finite), cls_vector)


def linear_head(vector_col: str, head_col: str, dim: int) -> Column:
    """Compute a vector's logit in double precision. ``head_col`` contains ``dim`` weights followed by the bias.

    For small dimensions the dot product is unrolled, so Spark compiles it. For large ones the generated
    method would be too big, so it uses higher-order functions, which Spark interprets.
    """
    x = quote_identifier(vector_col)
    w = quote_identifier(head_col)
    if dim <= _MAX_UNROLLED_WIDTH:
        dot_product = expr(
            " + ".join(f"double({x}[{i}]) * {w}[{i}]" for i in range(dim))
        )
    else:
        dot_product = array_sum(
            expr(f"transform({x}, (_value, _place) -> double(_value) * {w}[_place])")
        )
    return dot_product + column(head_col)[dim]


def array_sum(values: Column) -> Column:
    """Sum an array's elements as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
