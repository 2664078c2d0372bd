import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tests.support.results import collect_sorted_tuples
from twofold.operators.ordering import (
    Slices,
    first_rows,
    with_positions,
    build_value_sort_key,
)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (
            "bigint",
            [-(2**63), 2**63 - 1, *range(2**60, 2**60 + 50), *range(-3000, 3000, 20)],
        ),
        (
            "double",
            [-math.inf, -0.0, math.inf, *(0.5 + step * 2**-53 for step in range(300))],
        ),
        (
            "string",
            ["", "Ｅ", "😀", *(f"common prefix {number}" for number in range(300))],
        ),
    ],
)
def test_running_totals_match_sequential_reference(frame, kind, values, descending):
    rng, rows, expected = random.Random(0), [], []
    for group, size in (("large", len(values)), (None, 40), ("single", 1)):
        keys = [None, *sorted(rng.sample(values, size), reverse=descending)]
        amounts = [rng.choice([None, 1, 5]) for _ in keys]
        running_totals = list(itertools.accumulate(amount or 0 for amount in amounts))
        rows += [(group, key, amount) for key, amount in zip(keys, amounts)]
        expected += [
            (group, *fields, running_totals[-1])
            for fields in zip(keys, running_totals, [*amounts[1:], None])
        ]
    df = frame(rows, f"g string, k {kind}, n int")
    slices = Slices(df, build_value_sort_key(df, "k", descending), ["g"])
    result_df = slices.accumulate(slices.rows, {"sum": "n"}, peek=["n"])
    assert Counter(
        collect_sorted_tuples(result_df.select("g", "k", "sum", "next_n", "sum_total"))
    ) == Counter(expected)


def test_skewed_group_with_clustered_keys_is_split_into_small_slices(spark):
    df = spark.range(60_000).select(
        lit("hot").alias("g"), (0.5 + F.pow("id", 2) * 1e-15).alias("k")
    )
    slices = Slices(df, build_value_sort_key(df, "k"), ["g"])
    assert (
        slices.summarize(slices.rows, count("*").alias("n")).agg(F.max("n")).first()[0]
        < 60_000 / 8
    )


@pytest.mark.parametrize(
    ("n_distinct", "n_ranges"), [(500, {1}), (10_000, {4, 5, 6, 7})]
)
def test_min_range_size_limits_range_count(spark, n_distinct, n_ranges):
    df = spark.range(60_000).select((col("id") % n_distinct).alias("k"))
    slices = Slices(df, build_value_sort_key(df, "k", min_range_size=2000))
    assert slices.summarize(slices.rows, count("*")).count() in n_ranges


def test_with_positions_handles_empty_input(frame):
    empty_df = frame([], "k bigint")
    assert with_positions(empty_df, build_value_sort_key(empty_df, "k")).count() == 0


@pytest.mark.parametrize("n", [2, 1200])
def test_top_n_per_group_with_top_k_and_slice_strategies(spark, n):
    df = spark.range(1500).withColumn("g", col("id") > 0)
    expected = [(False, 1, 0)] + [(True, rank, 1500 - rank) for rank in range(1, n + 1)]
    assert (
        collect_sorted_tuples(
            first_rows(df, "id", n, ["g"], descending=True).select("g", "row_no", "id")
        )
        == expected
    )
