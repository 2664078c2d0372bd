"""Pipeline stage that converts a raw table to feature vectors and can be reapplied to new data."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, lit, when

from twofold.functions.categories import yes_no_flag
from twofold.functions.columns import column, require_columns
from twofold.functions.missing import is_finite
from twofold.models.stage import FittedStage
from twofold.operators.encoding import (
    Categories,
    fit_categories,
    get_indicator_names,
    one_hot_encode,
)
from twofold.operators.profiling import SPARSE_THRESHOLD, find_sparse_columns
from twofold.operators.sampling import TEST_SIZE, train_test_split


@dataclass(frozen=True)
class ColumnRoles:
    """The id, label and feature columns of a raw table. Unlisted columns are not used as features.

    The label and flag columns contain ``Yes`` or ``No``.
    """

    id_col: str
    label: str
    numeric: Sequence[str]
    flags: Sequence[str] = ()
    categorical: Sequence[str] = ()

    @property
    def inputs(self) -> list[str]:
        """The input columns used to build features."""
        return [*self.numeric, *self.flags, *self.categorical]

    def without(self, cols: Sequence[str]) -> "ColumnRoles":
        """Return a copy that excludes the given input columns."""
        roles = ("numeric", "flags", "categorical")
        return replace(
            self,
            **{
                role: [name for name in getattr(self, role) if name not in cols]
                for role in roles
            }
        )


class TablePreparation(Estimator):
    """Estimator that excludes input columns with too many missing values and fits categories for the rest."""

    def __init__(self, roles: ColumnRoles, sparse_threshold: float = SPARSE_THRESHOLD):
        super().__init__()
        self.roles = roles
        self.sparse_threshold = sparse_threshold

    def _fit(self, dataset: DataFrame) -> "TablePreparationModel":
        require_columns(
            dataset, [self.roles.id_col, self.roles.label, *self.roles.inputs]
        )
        sparse_cols = find_sparse_columns(
            dataset, [self.roles.label, *self.roles.inputs], self.sparse_threshold
        )
        selected_roles = self.roles.without(sparse_cols)
        return TablePreparationModel(
            id_col=selected_roles.id_col,
            label=selected_roles.label,
            numeric=selected_roles.numeric,
            flags=selected_roles.flags,
            categories=fit_categories(dataset, selected_roles.categorical),
        )


class TablePreparationModel(FittedStage):
    """Assembles ``features`` from the selected numeric columns, flags and one-hot indicators, in that order.

    ``features`` is null unless every selected numeric value is finite and every selected flag is ``Yes`` or ``No``.
    Null and unseen categories are encoded as all zeros; ``n_unseen`` counts the unseen ones.
    """

    @property
    def categories(self) -> Categories:
        return self.learned["categories"]

    @property
    def feature_names(self) -> list[str]:
        return [
            *self.learned["numeric"],
            *self.learned["flags"],
            *get_indicator_names(self.categories),
        ]

    def encode(self, raw_df: DataFrame) -> DataFrame:
        """Replace the selected categorical columns with ``indicators`` and ``n_unseen``."""
        return self._with_indicators(raw_df).drop(*self.categories)

    def labelled_rows(self, encoded_df: DataFrame) -> DataFrame:
        """Return the id, ``features`` and ``label`` of encoded rows with complete features and a valid label."""
        label = yes_no_flag(self.learned["label"])
        valid_df = encoded_df.where(self._is_complete() & label.isNotNull())
        return valid_df.select(
            self.learned["id_col"],
            self._features().alias("features"),
            label.alias("label"),
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, [*self.learned["numeric"], *self.learned["flags"]])
        features = when(self._is_complete(), self._features())
        return (
            self._with_indicators(dataset)
            .withColumn("features", features)
            .drop("indicators")
        )

    def _with_indicators(self, raw_df: DataFrame) -> DataFrame:
        return one_hot_encode(
            raw_df, list(self.categories), self.categories, "double"
        ).drop("active")

    def _is_complete(self) -> Column:
        is_complete = lit(True)
        for name in self.learned["numeric"]:
            is_complete &= is_finite(name)
        for name in self.learned["flags"]:
            is_complete &= column(name).isin("Yes", "No")
        return is_complete

    def _features(self) -> Column:
        base_features = array(
            *map(column, self.learned["numeric"]),
            *map(yes_no_flag, self.learned["flags"])
        )
        return concat(base_features.cast("array<double>"), "indicators")


def prepare_table(
    raw_df: DataFrame,
    roles: ColumnRoles,
    sparse_threshold: float = SPARSE_THRESHOLD,
    test_size: float = TEST_SIZE,
    seed: int = 0,
) -> tuple[TablePreparationModel, DataFrame]:
    """Fit the preparation stage and return it with the id, ``features``, ``label`` and ``split`` of the valid rows.

    Columns and categories are fitted on the full table before any rows are filtered, so rows with a missing
    category are retained and a category keeps its indicator even if all of its rows are dropped.
    """
    preparation = TablePreparation(roles, sparse_threshold).fit(raw_df)
    labelled_df = preparation.labelled_rows(preparation.encode(raw_df))
    return preparation, train_test_split(labelled_df, roles.id_col, test_size, seed)
