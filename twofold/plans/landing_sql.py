"""DuckDB reference queries for ``landing``."""

from twofold.sources.catalog import MEASUREMENT_COLUMNS, OBSERVATION_COLUMNS

MISSING_TOKENS_SQL = (
    "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', '<NA>', '#N/A')"
)
NUMBER_PATTERN_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def split_lines_sql(table: str, sep: str) -> str:
    """Build SQL that splits each non-blank line of ``table`` into unquoted ``fields``."""
    return rf"""
    SELECT *, list_transform(
        regexp_extract_all(regexp_replace(line, '\r$', '') || '{sep}', '("(?:[^"]|"")*"|[^{sep}]*){sep}', 1),
        lambda f: if(regexp_full_match(f, '"(?:[^"]|"")*"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM {table}
    WHERE NOT regexp_full_match(line, '[\s\v\x85\p{{Z}}]*')"""


_VALIDATED_LINES_CTES = f"""
split_lines AS ({split_lines_sql("weather_csv_lines", ",")}),
checked AS (
    SELECT *, list_filter({[OBSERVATION_COLUMNS.index(name) + 1 for name in MEASUREMENT_COLUMNS]},
        lambda i: fields[i] NOT IN {MISSING_TOKENS_SQL} AND NOT regexp_full_match(fields[i], {NUMBER_PATTERN_SQL}))[1] AS bad_place,
        len(fields) > 23 AS too_long
    FROM split_lines WHERE line_no <> 1)"""

_TYPED_FIELDS = ", ".join(
    f"TRY_CAST(if(fields[{ordinal}] IN {MISSING_TOKENS_SQL}, NULL, fields[{ordinal}])"
    f" AS {'DOUBLE' if name in MEASUREMENT_COLUMNS else 'VARCHAR'}) AS {name}"
    for ordinal, name in enumerate(OBSERVATION_COLUMNS, 1)
)

TYPED_OBSERVATIONS = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT line_id, {_TYPED_FIELDS} FROM checked WHERE NOT too_long AND bad_place IS NULL"""

REJECTED_LINES = f"""
WITH {_VALIDATED_LINES_CTES}
SELECT line_id, file_name, line_no, len(fields)::INT AS n_fields,
       if(too_long, 'too_many_fields', 'bad_number') AS reason,
       if(too_long, NULL, {list(OBSERVATION_COLUMNS)}[bad_place]) AS column_name,
       if(too_long, NULL, fields[bad_place]) AS bad_value
FROM checked WHERE too_long OR bad_place IS NOT NULL"""

INFERRED_FILE_SCHEMAS = f"""
WITH split_lines AS ({split_lines_sql("weather_csv_lines", ",")}),
header_fields AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS column_name
    FROM split_lines WHERE line_no = 1),
cells AS (
    SELECT h.*, r.line_id, if(r.fields[ordinal] IN {MISSING_TOKENS_SQL}, NULL, r.fields[ordinal]) AS cell
    FROM header_fields h
    LEFT JOIN split_lines r ON r.file_name = h.file_name AND r.line_no > 1 AND len(r.fields) <= width)
SELECT file_name, ordinal::INT AS ordinal, column_name,
       CASE WHEN count(line_id) > 0 AND count(line_id) = count(TRY_CAST(cell AS BIGINT))
                     FILTER (regexp_full_match(cell, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN count(cell) = count(cell) FILTER (regexp_full_match(cell, {NUMBER_PATTERN_SQL})) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(line_id) AS n_records, count(cell) AS non_missing
FROM cells GROUP BY file_name, ordinal, column_name"""

LABELLED_SENTENCES = f"""
WITH split_lines AS ({split_lines_sql("sentence_tsv_lines", chr(9))}),
picked AS (
    SELECT r.line_id, r.split, r.fields[list_position(h.fields, 'sentence')] AS sentence,
           r.fields[list_position(h.fields, 'label')] AS label
    FROM split_lines r JOIN split_lines h ON r.file_name = h.file_name AND h.line_no = 1 AND r.line_no <> 1
    WHERE list_has_all(h.fields, ['sentence', 'label']) AND len(r.fields) <= len(h.fields))
SELECT line_id, split, nullif(sentence, '') AS sentence, label::INT AS label FROM picked WHERE label IN ('0', '1')"""
