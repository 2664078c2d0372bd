"""Drop unusable columns and rows, and look up or join rows by id."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from twofold.functions.columns import column, require_columns
from twofold.functions.missing import nan_to_null
from twofold.operators.joins import broadcast_if_small, fits_broadcast, salted_join
from twofold.operators.profiling import SPARSE_THRESHOLD, find_sparse_columns


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, this raises if a column does not exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, keep: Sequence[str] = ()
) -> DataFrame:
    """Drop columns whose fraction of missing values exceeds ``threshold``, except those in ``keep``."""
    require_columns(df, keep)
    return df.drop(
        *[
            name
            for name in find_sparse_columns(df, threshold=threshold)
            if name not in keep
        ]
    )


def drop_missing_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the columns. The null checks are pushed down to the file scan."""
    cols = df.columns if cols is None else cols
    require_columns(df, cols)
    is_complete = lit(True)
    for name in cols:
        is_complete &= (
            column(name).isNotNull() & nan_to_null(df.schema[name]).isNotNull()
        )
    return df.where(is_complete)


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column."""
    return df.select(*[nan_to_null(field).alias(field.name) for field in df.schema])


def lookup_rows(df: DataFrame, id_col: str, ids: DataFrame | Iterable) -> DataFrame:
    """Return rows whose id is in ``ids``, an iterable or a DataFrame with ``id_col``, ignoring duplicates in ``ids``."""
    if not isinstance(ids, DataFrame):
        return df.where(column(id_col).isin(list(ids)))
    return df.join(
        broadcast_if_small(ids.select(id_col).distinct()), id_col, "left_semi"
    )


def attach_columns(
    df: DataFrame, lookup_df: DataFrame, id_col: str, cols: Sequence[str]
) -> DataFrame:
    """Left-join ``cols`` from ``lookup_df``, which must have one row per id, replacing columns of the same name.

    Unmatched rows get nulls, and ``df`` may contain duplicate ids. If its distinct ids are small enough to
    broadcast, ``lookup_df`` is filtered to them during its scan to avoid shuffling the whole table.
    """
    require_columns(lookup_df, [id_col, *cols])
    right_df = lookup_df.select(id_col, *cols)
    join_keys_df = df.select(id_col).distinct()
    if fits_broadcast(join_keys_df):
        right_df = right_df.join(broadcast(join_keys_df), id_col, "left_semi")
    left_df = df.drop(*cols)
    return salted_join(left_df, right_df, [id_col], left_df.columns, "left").select(
        *map(column, [*left_df.columns, *cols])
    )
