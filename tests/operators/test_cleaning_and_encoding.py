import math

import pandas as pd
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.results import collect_sorted_tuples
from twofold.operators.cleaning import (
    attach_columns,
    drop_columns,
    drop_missing_rows,
    drop_sparse_columns,
    lookup_rows,
)
from twofold.operators.encoding import (
    fit_categories,
    get_indicator_names,
    one_hot_encode,
    one_hot_encode_columns,
)
from twofold.operators.joins import fits_broadcast, lookup_join, salted_join
from twofold.operators.scaling import fit_scaling, standard_scale
from twofold.operators.versions import (
    get_latest_versions,
    upsert_rows,
    deduplicate_within_batches,
)


def test_drop_columns_rejects_missing_column(frame):
    with pytest.raises(ValueError, match=r"\['location'\] are absent"):
        drop_columns(
            frame([(1, "x")], "id int, obs_date string"), ["obs_date", "location"]
        )


def test_drop_sparse_columns_keeps_protected_columns_and_is_idempotent(frame):
    df = frame(
        [(1, None, None), (2, 1.0, "Yes")], "id int, sunshine double, label string"
    )
    pruned_df = drop_sparse_columns(df, keep=["label"])
    assert (
        pruned_df.columns
        == drop_sparse_columns(pruned_df, keep=["label"]).columns
        == ["id", "label"]
    )


def test_drop_missing_rows_treats_only_null_and_nan_as_missing(frame):
    df = frame(
        [(1, math.inf, ""), (2, math.nan, "a"), (3, None, "a"), (4, 1.0, None)],
        "id int, x double, t string",
    )
    assert collect_sorted_tuples(drop_missing_rows(df).select("id")) == [(1,)]
    assert collect_sorted_tuples(drop_missing_rows(df, ["x"]).select("id")) == [
        (1,),
        (4,),
    ]


def test_lookup_rows_ignores_duplicate_keys_in_list_or_dataframe(spark, frame):
    assert collect_sorted_tuples(lookup_rows(spark.range(5), "id", [3, 3, 9])) == [(3,)]
    assert collect_sorted_tuples(
        lookup_rows(
            spark.range(5), "id", frame([(3,), (3,), (9,), (None,)], "id bigint")
        )
    ) == [(3,)]


def test_attach_columns_overwrites_existing_columns(frame):
    left_df = frame([(1, "old"), (1, "old"), (2, "old")], "id int, flag string")
    right_df = frame([(1, "new"), (3, "unused")], "id int, flag string")
    assert collect_sorted_tuples(attach_columns(left_df, right_df, "id", ["flag"])) == [
        (1, "new"),
        (1, "new"),
        (2, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(frame, how):
    df = frame(
        [(i, "hot" if i < 1900 else str(i % 3)) for i in range(2000)],
        "id int, key string",
    )
    lookup_df = frame([("hot", 1), ("0", 2), ("unused", 3)], "key string, value int")
    assert fits_broadcast(lookup_df) and not fits_broadcast(lookup_df, max_bytes=100)
    expected = collect_sorted_tuples(df.join(lookup_df, ["key"], how))
    assert (
        collect_sorted_tuples(lookup_join(df, lookup_df, ["key"], "id", how))
        == expected
    )
    assert (
        collect_sorted_tuples(
            lookup_join(df, lookup_df, ["key"], "id", how, max_bytes=100)
        )
        == expected
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, session_settings):
    session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(10_000).selectExpr("id", "7L AS key")
    lookup_df = spark.range(10).toDF("key")
    partition_sizes = (
        salted_join(df, lookup_df, ["key"], ["id"])
        .groupBy(spark_partition_id())
        .count()
        .toPandas()["count"]
    )
    assert partition_sizes.sum() == 10_000 and partition_sizes.max() < 5_000


def test_deduplicates_within_each_arrow_batch(frame):
    df = frame([(1, "a")] * 50 + [(2, None), (1, "a")], "id bigint, v string").coalesce(
        1
    )
    assert collect_sorted_tuples(deduplicate_within_batches(df, "id")) == [
        (1, "a"),
        (2, None),
    ]


def test_upsert_replaces_whole_row_with_latest_version(frame):
    feed_rows = [(1, 5, 1, "a"), (1, 5, 2, None), (1, 4, 3, "late"), (3, 1, 4, "new")]
    feed_df = frame(feed_rows, "id int, at int, no int, v string")
    latest_df = get_latest_versions(feed_df, ["id"], ["at", "no"])
    merged_df = upsert_rows(
        frame([(1, "stored"), (2, "stored")], "id int, v string"), latest_df, "id"
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, None, "updated"),
        (2, "stored", "kept"),
        (3, "new", "inserted"),
    ]
    assert collect_sorted_tuples(
        upsert_rows(merged_df, latest_df, "id").drop("outcome")
    ) == collect_sorted_tuples(merged_df.drop("outcome"))


def test_one_hot_encoding_matches_pandas(frame):
    rows = [(0, "W", "b"), (1, "E", None), (2, None, None), (3, "w", "a"), (4, "", "a")]
    expected = pd.get_dummies(
        pd.DataFrame(rows, columns=["id", "gust", "noon"]).drop(columns="id"), dtype=int
    )
    df = frame(rows, "id int, gust string, noon string")
    encoded_rows = one_hot_encode(df, ["gust", "noon"]).orderBy("id").collect()
    assert get_indicator_names(fit_categories(df, ["gust", "noon"])) == list(
        expected.columns
    )
    assert [row.indicators for row in encoded_rows] == expected.values.tolist()
    assert [row.active for row in encoded_rows] == [
        list(expected.columns[row == 1]) for row in expected.values
    ]
    wide_pdf = (
        one_hot_encode_columns(df, ["gust", "noon"]).orderBy("id").drop("id").toPandas()
    )
    pd.testing.assert_frame_equal(wide_pdf, expected, check_dtype=False)


def test_fit_categories_raises_above_max_categories(spark, session_settings):
    session_settings({"spark.twofold.maxCategories": "10"})
    with pytest.raises(ValueError, match="more than 10 categories"):
        fit_categories(spark.range(11), ["id"])


def test_scaling_uses_population_stddev_and_unit_scale_for_constants(frame):
    schema = "x double, constant double, empty double"
    train_df = frame([(x, 0.1, math.nan) for x in (1, 2, 3, 4, math.inf, None)], schema)
    scaled_df = standard_scale(
        frame([(1, 2.1, 5)], schema),
        train_df.columns,
        fit_scaling(train_df, train_df.columns),
    )
    assert collect_sorted_tuples(scaled_df) == [
        (pytest.approx(-1.341641), pytest.approx(2), None)
    ]
    assert {dtype for _, dtype in scaled_df.dtypes} == {"double"}
