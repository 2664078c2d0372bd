"""Typed loading, validation and schema inference for CSV files with a header row."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    arrays_overlap,
    bool_and,
    bool_or,
    btrim,
    coalesce,
    concat,
    count,
    count_if,
    get,
    lit,
    max_by,
    posexplode,
    raise_error,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from twofold.functions.columns import array_literal, column, prevent_inlining
from twofold.functions.delimited import (
    are_decimal_numbers,
    ends_inside_quotes,
    is_blank,
    is_decimal_number,
    is_whole_number,
    missing_to_null,
    split_fields,
)
from twofold.operators.joins import lookup_join
from twofold.sources.lines import file_headers

_CORRUPT_RECORD_COL = "_uneven_record"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read well-formed CSV files, converting missing-value tokens to null.

    Without a schema, each column is inferred as bigint, double or string in one full pass. Dates remain strings.
    Missing trailing fields are null. The job fails on a record with more fields than the header, or an invalid value
    in a declared numeric column. For files that may contain such lines, use ``parse_csv_lines``, which flags them.

    Args:
        multi_line: whether quoted fields may contain line breaks, in which case a file cannot be split across tasks.
            By default this is detected with an extra pass over the lines.
    """
    if multi_line is None:
        multi_line = (
            not spark.read.text(path).where(ends_inside_quotes("value", ",")).isEmpty()
        )
    options = {
        "header": True,
        "escape": '"',
        "enforceSchema": False,
        "multiLine": multi_line,
    }
    header = spark.read.csv(path, **options).schema
    if schema is not None and len(schema) != len(header):
        raise ValueError(
            f"the schema has {len(schema)} columns, but the files have {header.names}"
        )

    # Spark stores the raw text of records with too many or too few fields in the corrupt record column.
    read_schema = StructType([*header, StructField(_CORRUPT_RECORD_COL, StringType())])
    raw_df = spark.read.csv(
        path, read_schema, columnNameOfCorruptRecord=_CORRUPT_RECORD_COL, **options
    )
    has_extra_fields = size(
        split_fields(btrim(_CORRUPT_RECORD_COL, lit("\r\n")), ",")
    ) > len(header)
    # Use a single transform: a check per token and column generates a method too large for the JVM to compile.
    fields = transform(array(*map(column, header.names)), missing_to_null)
    parse_error = _raise_parse_error(
        "a record has more fields than the header", F.col(_CORRUPT_RECORD_COL)
    )
    fields_df = raw_df.select(
        when(has_extra_fields, parse_error).otherwise(fields).alias("fields")
    )
    if schema is not None:
        return fields_df.select(
            *[
                _cast_to_declared_type(fields_df.fields[i], field)
                for i, field in enumerate(schema)
            ]
        )
    dtypes = _infer_column_types(fields_df, len(header))
    return fields_df.select(
        *[
            fields_df.fields[i].cast(dtypes[i]).alias(name)
            for i, name in enumerate(header.names)
        ]
    )


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse raw CSV lines, batch or streaming, against a declared schema without a shuffle.

    Each file's first line and blank lines are skipped. Fields map to columns by position, and missing
    trailing fields are null. Adds the typed columns and ``fault``, which is null for an accepted line
    and otherwise holds ``n_fields``, ``reason``, ``column_name`` and ``bad_value``. The reason is
    ``too_many_fields``, or ``bad_number`` for the first numeric column with an invalid value.
    """
    fields_df = _filter_data_lines(lines).withColumn(
        "_fields", transform(split_fields("line", ","), missing_to_null)
    )
    n_fields = size("_fields")
    return _apply_schema(
        fields_df, schema, n_fields, when(n_fields > len(schema), "too_many_fields")
    )


def parse_csv_lines_by_header(
    lines: DataFrame, schema: StructType, header_names: Sequence[str]
) -> DataFrame:
    """Parse like ``parse_csv_lines``, but use each file's header to handle reordered or missing columns.

    ``header_names`` has one name per schema column. Names must match exactly, and the first occurrence of a duplicate
    is used. Unknown columns are ignored, and columns missing from the header are null. A line may have at most as many
    fields as its header. If a header matches no column, all lines of that file are rejected as ``bad_header``.
    """
    index_cols = {
        f"_place_{i}": array_position("header", name).cast("int") - 1
        for i, name in enumerate(header_names)
    }
    valid_headers = file_headers(lines, ",").where(
        arrays_overlap("header", array_literal(header_names, "string"))
    )
    layouts = valid_headers.withColumns(
        {"_width": size("header"), **index_cols}
    ).select("file_name", "_width", *index_cols)
    fields_df = lookup_join(
        _filter_data_lines(lines), layouts, ["file_name"], "line_id", "left"
    ).withColumn(
        "_landed",
        prevent_inlining(transform(split_fields("line", ","), missing_to_null)),
    )
    aligned_df = fields_df.withColumn(
        "_fields", prevent_inlining(array(*[get("_landed", col) for col in index_cols]))
    )
    n_fields = size("_landed")
    n_header_fields = F.col("_width")
    reject_reason = when(n_header_fields.isNull(), "bad_header").when(
        n_fields > n_header_fields, "too_many_fields"
    )
    return _apply_schema(aligned_df, schema, n_fields, reject_reason).select(
        *lines.columns, "fault", *schema.names
    )


def infer_csv_schema(lines: DataFrame) -> DataFrame:
    """Infer the column types of each input file from all of its values.

    Returns one row per ``file_name`` and ``ordinal``, with ``column_name``, ``inferred_type``, ``n_records`` and
    ``non_missing``. Blank lines and lines with more fields than the header are skipped, and a file
    without a header produces no rows.
    """
    headers = file_headers(lines, ",").select(
        "file_name", "header_line_id", size("header").alias("width")
    )
    is_header = F.col("line_id") == F.col("header_line_id")
    null_padding = array_repeat(
        lit(None).cast("string"), F.col("width") - size("fields")
    )
    is_record = ~F.col("is_header")
    value = when(is_record, missing_to_null(F.col("col")))
    return (
        lookup_join(lines, headers, ["file_name"], "line_id")
        .where(is_header | ((F.col("line_no") > 1) & ~is_blank("line")))
        .withColumn("fields", prevent_inlining(split_fields("line", ",")))
        .where(size("fields") <= F.col("width"))
        .select(
            "file_name",
            is_header.alias("is_header"),
            posexplode(concat("fields", null_padding)),
        )
        .groupBy(
            "file_name",
            (F.col("pos") + 1).alias("ordinal"),
            when(~is_record, F.col("col")).alias("name"),
        )
        .agg(
            _infer_type(value).alias("type"),
            count_if(is_record).alias("n"),
            count(value).alias("filled"),
        )
        .groupBy("file_name", "ordinal")
        .agg(
            F.max("name").alias("column_name"),
            max_by("type", "n").alias("inferred_type"),
            F.sum("n").alias("n_records"),
            F.sum("filled").alias("non_missing"),
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") != 1) & ~is_blank("line"))


def _apply_schema(
    df: DataFrame, schema: StructType, n_fields: Column, reject_reason: Column
) -> DataFrame:
    """Replace ``_fields``, which must be in schema order, with ``fault`` and the typed columns.

    A non-null ``reject_reason`` takes precedence over ``bad_number``.
    """
    unsupported = [
        field.name
        for field in schema
        if field.dataType not in (StringType(), DoubleType())
    ]
    if unsupported:
        raise ValueError(f"columns {unsupported} must be declared as string or double")
    numeric_indices = [
        i for i, field in enumerate(schema) if field.dataType == DoubleType()
    ]

    fields = F.col("_fields")
    raw_values = [get(fields, i) for i in range(len(schema))]
    invalid_indices = F.filter(
        array_literal(numeric_indices, "int"),
        lambda i: ~is_decimal_number(get(fields, i)),
    )
    first_invalid_index = when(reject_reason.isNull(), get(invalid_indices, 0))
    error_details = struct(
        n_fields.alias("n_fields"),
        coalesce(reject_reason, lit("bad_number")).alias("reason"),
        array_literal(schema.names, "string")[first_invalid_index].alias("column_name"),
        fields[first_invalid_index].alias("bad_value"),
    )
    is_invalid = reject_reason.isNotNull() | ~are_decimal_numbers(
        [raw_values[i] for i in numeric_indices]
    )
    return (
        df.withColumn("fault", prevent_inlining(when(is_invalid, error_details)))
        .withColumns(
            {
                field.name: raw_value.try_cast(field.dataType)
                for field, raw_value in zip(schema, raw_values)
            }
        )
        .drop("_fields")
    )


def _cast_to_declared_type(raw_value: Column, field: StructField) -> Column:
    """Cast a string column to the field's type, failing on invalid values.

    A plain Spark cast would parse ``64F`` as 64 and, without ANSI mode, silently turn invalid values into null.
    """
    value = raw_value.try_cast(field.dataType)
    is_invalid = raw_value.isNotNull() & value.isNull()
    if isinstance(field.dataType, (FloatType, DoubleType)):
        is_invalid |= ~is_decimal_number(raw_value) & (F.abs(value) != math.inf)
    parse_error = _raise_parse_error(
        f"a value of {field.name} is no {field.dataType.simpleString()}", raw_value
    )
    return when(is_invalid, parse_error).otherwise(value).alias(field.name)


def _raise_parse_error(message: str, raw_value: Column) -> Column:
    return raise_error(concat(lit(f"{message}: "), raw_value))


def _infer_column_types(df: DataFrame, n_columns: int) -> list[str]:
    """Infer a type for each position in the ``fields`` array column."""
    types_by_index = dict(
        df.select(posexplode("fields"))
        .groupBy("pos")
        .agg(_infer_type(F.col("col")))
        .collect()
    )
    return [types_by_index.get(i, "double") for i in range(n_columns)]


def _infer_type(value: Column) -> Column:
    """Build an aggregate that infers the narrowest type for the values. Integers with nulls widen to double."""
    all_integers = bool_and(coalesce(is_whole_number(value), lit(False)))
    any_non_numeric = bool_or(~is_decimal_number(value))
    return (
        when(all_integers, "bigint").when(any_non_numeric, "string").otherwise("double")
    )
