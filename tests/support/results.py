"""Query a data directory with DuckDB and compare results regardless of row order."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa

from twofold.sources.catalog import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in filter(sql.__contains__, SCHEMAS):
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def assert_roc_curve_close(
    points: pd.DataFrame, exact_curve: pd.DataFrame, tolerance: float = 0.001
) -> None:
    """Assert one point per FPR percent, with TPR non-decreasing and within tolerance of the exact ROC curve."""
    points = points.sort_values("fpr_percent")
    assert list(points.fpr_percent) == list(range(101))
    assert points.tpr.is_monotonic_increasing and points.tpr.iloc[-1] == 1
    lower_bound = np.interp(
        points.fpr_percent / 100 - tolerance, exact_curve.fpr, exact_curve.tpr
    )
    upper_bound = np.interp(
        points.fpr_percent / 100 + tolerance, exact_curve.fpr, exact_curve.tpr
    )
    assert points.tpr.between(lower_bound - tolerance, upper_bound + tolerance).all()


def collect_sorted_tuples(df) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positive_scores = scores[labels == 1][:, None]
    negative_scores = scores[labels == 0][None, :]
    return float(
        np.mean(
            (positive_scores > negative_scores)
            + 0.5 * (positive_scores == negative_scores)
        )
    )


def _sort_key(row: dict) -> tuple[str, str]:
    exact_values = [
        value for value in row.values() if not isinstance(value, (float, list))
    ]
    return repr(exact_values), repr(
        [value + 0.0 for value in row.values() if isinstance(value, float)]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b
