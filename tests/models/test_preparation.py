import math

import pytest

from tests.support.results import collect_sorted_tuples
from twofold.models.preparation import (
    ColumnRoles,
    TablePreparation,
    TablePreparationModel,
    prepare_table,
)

SCHEMA = (
    "id int, temp double, sunshine double, gust string, today string, tomorrow string"
)
ROLES = ColumnRoles(
    "id",
    "tomorrow",
    numeric=["temp", "sunshine"],
    flags=["today"],
    categorical=["gust"],
)
WEATHER_ROWS = [
    (0, 10.0, None, "W", "No", "No"),
    (1, 12.0, 5.0, "E", "No", "Yes"),
    (2, None, None, "N", "Yes", "No"),
    (3, 16.0, 7.0, None, "No", "Yes"),
    (4, 18.0, None, "W", "Yes", "Yes"),
    (5, 20.0, 8.0, "E", "Yes", None),
    (6, 22.0, 9.0, "W", "No", "No"),
    (7, 24.0, None, "E", "No", "No"),
]


def test_columns_and_categories_are_fitted_before_dropping_rows(frame):
    model, prepared_df = prepare_table(frame(WEATHER_ROWS, SCHEMA), ROLES)
    assert model.feature_names == ["temp", "today", "gust_E", "gust_N", "gust_W"]
    assert collect_sorted_tuples(prepared_df.drop("split")) == [
        (0, [10, 0, 0, 0, 1], 0),
        (1, [12, 0, 1, 0, 0], 1),
        (3, [16, 0, 0, 0, 0], 1),
        (4, [18, 1, 0, 0, 1], 1),
        (6, [22, 0, 0, 0, 1], 0),
        (7, [24, 0, 1, 0, 0], 0),
    ]
    assert prepared_df.where("split = 'test'").count() == 2


def test_saved_preparation_model_transforms_unlabelled_rows(frame, tmp_path):
    TablePreparation(ROLES).fit(frame(WEATHER_ROWS, SCHEMA)).save(
        str(tmp_path / "preparation")
    )
    model = TablePreparationModel.load(str(tmp_path / "preparation"))
    new_rows = [
        (1, 5.0, "VRB", "Yes"),
        (2, math.inf, "VRB", "No"),
        (3, 5.0, "N", "yes"),
    ]
    new_df = frame(new_rows, "id int, temp double, gust string, today string")
    assert collect_sorted_tuples(
        model.transform(new_df).select("id", "features", "n_unseen")
    ) == [
        (1, [5, 1, 0, 0, 0], 1),
        (2, None, 1),
        (3, None, 0),
    ]
    with pytest.raises(ValueError, match="temp"):
        model.transform(new_df.drop("temp"))


def test_prepare_table_handles_all_sparse_input_columns(frame):
    model, prepared_df = prepare_table(
        frame([(0, None, None, None, None, "Yes")], SCHEMA), ROLES
    )
    assert (model.feature_names, collect_sorted_tuples(prepared_df)) == (
        [],
        [(0, [], 1, "test")],
    )
