import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support.results import collect_sorted_tuples
from twofold.operators import profiling
from twofold.operators.binning import compute_histograms, compute_pair_grid
from twofold.operators.profiling import (
    QUARTILES,
    approx_describe,
    approx_distinct_counts,
    describe,
    build_missing_report,
    describe_schema,
    find_sparse_columns,
)

STATISTICS = ["n_values", "mean", "std", "min_value", *QUARTILES, "max_value"]


@pytest.fixture(
    params=[1, profiling.VALUES_PER_SLICE], ids=["many slices", "few slices"]
)
def any_slicing(request, monkeypatch):
    monkeypatch.setattr(profiling, "VALUES_PER_SLICE", request.param)


def test_describe_matches_pandas_with_ties_and_large_offset(spark, any_slicing):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"tied": rng.integers(0, 9, 1002), "offset": 1e9 + rng.random(1002)}
    )
    summary_df = describe(spark.createDataFrame(pdf)).select("column_name", *STATISTICS)
    stats_by_column = {name: stats for name, *stats in summary_df.collect()}
    for name, expected in pdf.describe().items():
        assert stats_by_column[name] == pytest.approx(list(expected), rel=1e-9)


def test_describe_handles_few_or_no_values(frame, any_slicing):
    df = frame(
        [(1, 5, None), (2, math.inf, math.nan), (3, None, None), (4, None, None)],
        "a int, b double, c double",
    )
    assert collect_sorted_tuples(
        describe(df).select("column_name", "n_missing", *STATISTICS)
    ) == [
        ("a", 0, 4, 2.5, pytest.approx(1.290994), 1, 1.75, 2.5, 3.25, 4),
        ("b", 2, 1, 5, None, 5, 5, 5, 5, 5),
        ("c", 4, 0, *[None] * 7),
    ]
    assert (
        collect_sorted_tuples(describe(df.limit(0)).select(*STATISTICS))
        == [(0, *[None] * 7)] * 3
    )


def test_approx_quartiles_are_within_rank_error_bound(spark):
    n = 500_000
    df = spark.range(n).select(
        col("id").cast("double").alias("x"), lit(math.nan).alias("none")
    )
    stats_by_column = {
        row.column_name: row for row in approx_describe(df, ["x", "none"]).collect()
    }
    assert (
        stats_by_column["x"].n_values,
        stats_by_column["x"].min_value,
        stats_by_column["x"].max_value,
    ) == (n, 0, n - 1)
    assert all(
        abs(stats_by_column["x"][name] / n - quantile) <= 0.001
        for name, quantile in QUARTILES.items()
    )
    assert (stats_by_column["none"].n_values, stats_by_column["none"].q50) == (0, None)


def test_approx_distinct_counts_ignore_duplicates_and_missing_values(spark):
    df = spark.range(200_000).select(
        col("id").cast("string").alias("many"),
        lit([0.0, -0.0, math.nan, 1.5])[(col("id") % 4).cast("int")].alias("few"),
        lit("").alias("empty_text"),
        lit(None).cast("string").alias("none"),
    )
    estimates = dict(
        collect_sorted_tuples(
            approx_distinct_counts(df, df.columns).drop("non_missing")
        )
    )
    assert estimates == {
        "many": pytest.approx(200_000, rel=0.05),
        "few": 2,
        "empty_text": 1,
        "none": 0,
    }
    duplicated_df = df.union(df).repartition(3)
    assert estimates == dict(
        collect_sorted_tuples(
            approx_distinct_counts(duplicated_df, df.columns).drop("non_missing")
        )
    )


def test_column_at_missing_threshold_is_not_sparse(frame):
    rows = [
        (None if i < 3 else "NA", math.nan if i < 4 else math.inf, "")
        for i in range(20)
    ]
    df = frame(rows, "edge string, over double, `full.text` string")
    assert find_sparse_columns(df) == ["over"]
    assert collect_sorted_tuples(
        describe_schema(df).select("ordinal", "data_type", "non_missing")
    ) == [
        (1, "string", 17),
        (2, "double", 16),
        (3, "string", 20),
    ]
    assert (
        collect_sorted_tuples(
            build_missing_report(df.limit(0)).select("total", "fraction", "sparse")
        )
        == [(0, None, False)] * 3
    )


def test_histograms_handle_extreme_and_constant_values(frame):
    df = frame(
        [(0, 7, -1e308), (5, 7, 0), (10, 7, 1e308)],
        "x double, constant double, huge double",
    )
    counts_df = (
        compute_histograms(df, df.columns)
        .where("n_values > 0")
        .select("column_name", "bin", "n_values")
    )
    assert collect_sorted_tuples(counts_df.where("column_name <> 'huge'")) == [
        ("constant", 1, 3),
        ("x", 1, 1),
        ("x", 6, 1),
        ("x", 10, 1),
    ]
    assert (
        counts_df.where("column_name = 'huge'").agg(F.sum("n_values")).first()[0] == 3
    )


def test_columns_without_finite_values_produce_no_bins(frame):
    df = frame([(None, math.inf)], "x double, y double")
    assert (
        compute_histograms(df, df.columns).count()
        == compute_pair_grid(df, df.columns).count()
        == 0
    )
