import collections
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.results import collect_sorted_tuples
from twofold.operators.sampling import (
    assign_batches,
    head,
    shuffle_rows,
    assign_stratified_folds,
    train_test_split,
)


def get_test_split_ids(df, **options):
    return {
        row.id
        for row in train_test_split(df, "id", **options)
        .where("split = 'test'")
        .collect()
    }


@pytest.mark.parametrize(
    ("n", "n_test"),
    [(0, 0), (1, 1), (6, 2), (10, 3), (11, 4), (1000, 300), (200_001, 60_001)],
)
def test_exact_split_rounds_test_size_up(spark, n, n_test):
    assert (
        train_test_split(spark.range(n), "id").where("split = 'test'").count() == n_test
    )


def test_split_size_avoids_floating_point_rounding_error(spark):
    assert 0.07 * 100 > 7
    assert len(get_test_split_ids(spark.range(100), test_size=0.07)) == 7


@pytest.mark.parametrize("exact", [True, False])
def test_split_depends_only_on_ids_and_seed_and_samples_strided_ids_uniformly(
    spark, exact
):
    df = spark.range(0, 100_000, 10)
    test_ids = get_test_split_ids(df, exact=exact)
    assert test_ids == get_test_split_ids(df.repartition(3), exact=exact)
    assert test_ids != get_test_split_ids(df, exact=exact, seed=1)
    decile_counts = collections.Counter(row_id // 10_000 for row_id in test_ids)
    assert all(
        abs(decile_counts[decile] / 1000 - 0.3) <= 2.5 / math.sqrt(1000)
        for decile in range(10)
    )


def test_stable_split_preserves_assignments_as_table_grows(spark):
    extended_test_ids = get_test_split_ids(spark.range(5000), exact=False)
    assert get_test_split_ids(spark.range(500), exact=False) == {
        row_id for row_id in extended_test_ids if row_id < 500
    }


def test_split_rejects_duplicate_ids_and_invalid_test_size(spark, frame):
    with pytest.raises(ValueError, match="unique ids"):
        train_test_split(frame([(1,)] * 10, "id bigint"), "id")
    with pytest.raises(ValueError, match="test_size"):
        train_test_split(spark.range(5), "id", test_size=30)


def test_fold_remainders_carry_over_between_classes(frame):
    folds_df = assign_stratified_folds(
        frame(list(enumerate("AAAABBBB")), "id bigint, y string"), "y", "id"
    )
    assert [
        fold for _, fold in collect_sorted_tuples(folds_df.select("id", "fold"))
    ] == [0, 0, 1, 2, 0, 1, 1, 2]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    labels=st.lists(
        st.sampled_from(["b", "b", "b", "a", "B", None]), min_size=1, max_size=90
    ),
    k=st.integers(2, 5),
)
def test_folds_match_round_robin_reference(frame, labels, k):
    expected, class_start = {}, 0
    for label in dict.fromkeys(labels):
        row_ids = [
            row_id for row_id, row_label in enumerate(labels) if row_label == label
        ]
        expected |= dict(
            zip(
                row_ids,
                sorted((class_start + offset) % k for offset in range(len(row_ids))),
            )
        )
        class_start += len(row_ids)
    folds_df = assign_stratified_folds(
        frame(list(enumerate(labels)), "id bigint, y string"), "y", "id", k
    )
    assert dict(collect_sorted_tuples(folds_df.select("id", "fold"))) == expected


def test_fold_assignment_avoids_shuffle(spark, session_settings, capsys):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(100).selectExpr(
        "id", "id % 2 AS label", "array(id, id) AS features"
    )
    assign_stratified_folds(df, "label", "id").explain()
    assert set(re.findall(r"\w*Exchange", capsys.readouterr().out)) == {
        "BroadcastExchange"
    }


def test_each_epoch_is_an_independent_deterministic_permutation(spark):
    n, df = 2500, spark.range(0, 25_000, 10)
    shuffled = collect_sorted_tuples(
        shuffle_rows(df, "id", epochs=2).select("epoch", "id", "position", "batch_id")
    )
    assert shuffled == collect_sorted_tuples(
        shuffle_rows(df.repartition(3), "id", 2).select(
            "epoch", "id", "position", "batch_id"
        )
    )
    assert all(batch_id == position // 32 for _, _, position, batch_id in shuffled)
    permutations = np.array([row[2] for row in shuffled]).reshape(2, n)
    assert (np.sort(permutations) == np.arange(n)).all()
    correlations = np.corrcoef([np.arange(n), *permutations])[np.triu_indices(3, 1)]
    assert (abs(correlations) < 5 / math.sqrt(n)).all()


def test_assign_batches_and_head_order_by_non_contiguous_ids(frame):
    df = frame([(900,), (-5,), (7,), (8,), (2**40,)], "id bigint")
    assert [
        batch_id
        for _, batch_id in collect_sorted_tuples(
            assign_batches(df, "id", 2).select("id", "batch_id")
        )
    ] == [0, 0, 1, 1, 2]
    assert collect_sorted_tuples(head(df, "id", 2)) == [(-5, 1), (7, 2)]


@pytest.mark.parametrize(("n_rows", "n"), [(0, 3), (5, 0), (5, 9), (50_000, 100)])
def test_head_returns_first_rows_with_and_without_id_bound(spark, n_rows, n):
    expected = [(3 * i, i + 1) for i in range(min(n, n_rows))]
    assert (
        collect_sorted_tuples(
            head(spark.range(0, 3 * n_rows, 3).repartition(4), "id", n)
        )
        == expected
    )
