"""Category fitting, one-hot encoding and label binarisation for string columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    lit,
    posexplode,
    when,
)

from twofold.functions.categories import class_code, one_hot_array, is_unseen
from twofold.functions.columns import array_literal, column, require_columns
from twofold.limits import CATEGORY_LIMIT
from twofold.operators.ordering import (
    with_positions,
    with_running_totals,
    build_value_sort_key,
)
from twofold.operators.profiling import describe_schema

Categories = Mapping[str, Sequence[str]]


def count_categories(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` per ``column_name`` and ``category``. Values are compared exactly, and nulls are excluded."""
    require_columns(df, cols)
    values = array(*[column(name).cast("string") for name in cols]).cast(
        "array<string>"
    )
    return (
        df.select(posexplode(values).alias("column_no", "category"))
        .where(col("category").isNotNull())
        .groupBy("column_no", "category")
        .agg(count("*").alias("n_rows"))
        .withColumn("column_name", array_literal(cols, "string")[col("column_no")])
    )


def fit_categories(df: DataFrame, cols: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's categories in code-point order. Raises instead of truncating above the session's limit."""
    spark = df.sparkSession
    category_rows = (
        count_categories(df, cols)
        .select("column_name", "category")
        .limit(CATEGORY_LIMIT.of(spark) + 1)
        .collect()
    )
    CATEGORY_LIMIT.check(spark, len(category_rows), f"columns {list(cols)}")
    return {
        name: sorted(
            category for column_name, category in category_rows if column_name == name
        )
        for name in cols
    }


def get_indicator_names(categories: Categories) -> list[str]:
    """Return the ``<column>_<category>`` name of each element of ``indicators``."""
    return [
        f"{name}_{category}"
        for name, values in categories.items()
        for category in values
    ]


def one_hot_encode(
    df: DataFrame,
    cols: Sequence[str],
    categories: Categories | None = None,
    element_type: str = "int",
) -> DataFrame:
    """One-hot encode columns, fitting categories on ``df`` unless ``categories`` is provided.

    Adds ``indicators``, the one-hot vectors concatenated in column order; ``active``, the names of the
    indicators set to 1; and ``n_unseen``, the number of columns with an unseen category. Null and
    unseen values are encoded as all zeros, and no rows are dropped.
    """
    require_columns(df, cols)
    categories = fit_categories(df, cols) if categories is None else categories
    unseen_flags = {name: is_unseen(name, categories[name]) for name in cols}
    active_names = [
        when(~unseen_flags[name], concat(lit(f"{name}_"), column(name)))
        for name in cols
    ]
    one_hot_vectors = [
        one_hot_array(name, categories[name], element_type) for name in cols
    ]
    return df.withColumns(
        {
            "indicators": concat(array_literal([], element_type), *one_hot_vectors),
            "active": array_compact(array(*active_names).cast("array<string>")),
            "n_unseen": sum(
                (flag.cast("int") for flag in unseen_flags.values()), lit(0)
            ),
        }
    )


def one_hot_encode_columns(
    df: DataFrame, cols: Sequence[str], categories: Categories | None = None
) -> DataFrame:
    """Replace ``cols`` with one 0/1 column per category, appended last, for tools that need a flat table.

    Column names that differ only in case are ambiguous unless ``spark.sql.caseSensitive`` is enabled.
    """
    categories = fit_categories(df, cols) if categories is None else categories
    indicator_names = get_indicator_names({name: categories[name] for name in cols})
    indicators = [
        col("indicators")[i].alias(name) for i, name in enumerate(indicator_names)
    ]
    return one_hot_encode(df, cols, categories).select(
        *[column(name) for name in df.columns if name not in cols], *indicators
    )


def binarize_label(
    df: DataFrame, output_cols: Mapping[str, str], classes: Categories | None = None
) -> DataFrame:
    """Add a 0/1 label for each input column under the name it maps to in ``output_cols``, preserving nulls.

    Unless ``classes`` is provided, each column's classes are its distinct values in code-point order.
    """
    classes = fit_categories(df, list(output_cols)) if classes is None else classes
    return df.withColumns(
        {
            output_col: class_code(name, classes[name])
            for name, output_col in output_cols.items()
        }
    )


def describe_encoded_schema(
    df: DataFrame, categorical_cols: Sequence[str]
) -> DataFrame:
    """Describe the schema that one-hot encoding would produce, without building the wide table.

    Passthrough columns come first, followed by the indicators. ``n_ones`` counts the rows in which
    an indicator is 1.
    """
    passthrough_df = df.drop(*categorical_cols)
    counts_df = count_categories(df, categorical_cols).withColumn(
        "place", format_string("%09d%s", "column_no", "category")
    )
    indicators_df = with_positions(
        counts_df, build_value_sort_key(counts_df, "place")
    ).select(
        (col("position") + len(passthrough_df.columns) + 1)
        .cast("int")
        .alias("ordinal"),
        concat_ws("_", "column_name", "category").alias("column_name"),
        lit("int").alias("data_type"),
        lit(df.count()).cast("bigint").alias("non_missing"),
        col("n_rows").alias("n_ones"),
    )
    return indicators_df.unionByName(
        describe_schema(passthrough_df).drop("n_rows"), allowMissingColumns=True
    )


def compute_category_coverage(
    reference_df: DataFrame, new_df: DataFrame, cols: Sequence[str]
) -> DataFrame:
    """Compare the categories in the data an encoding was fitted on with those in new data.

    Returns ``fitted_rows`` and ``new_rows`` per column and category, plus ``category_index``, the index of
    the category's indicator within its column, which is null for categories not seen during fitting.
    """
    group_cols = ["column_name", "category"]
    reference_counts_df = count_categories(reference_df, cols).select(
        *group_cols, col("n_rows").alias("fitted_rows")
    )
    new_counts_df = count_categories(new_df, cols).select(
        *group_cols, col("n_rows").alias("new_rows")
    )
    combined_df = (
        reference_counts_df.unionByName(new_counts_df, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            *[
                coalesce(F.sum(name), lit(0)).alias(name)
                for name in ("fitted_rows", "new_rows")
            ]
        )
    )
    is_known = col("fitted_rows") > 0
    ranked_df = with_running_totals(
        combined_df,
        build_value_sort_key(combined_df, "category"),
        {"n_known": is_known.cast("int")},
        ["column_name"],
    )
    category_index = when(is_known, col("n_known") - 1).cast("int")
    return ranked_df.select(
        *group_cols, "fitted_rows", "new_rows", category_index.alias("category_index")
    )
