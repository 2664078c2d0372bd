"""DuckDB reference queries for ``profiles``."""

from twofold.sources.catalog import (
    WIND_DIRECTION_COLUMNS,
    MEASUREMENT_COLUMNS,
    OBSERVATION_COLUMNS,
)


def nan_to_null_sql(name: str) -> str:
    """Build a SQL expression that replaces NaN with NULL.

    Avoids ``isnan``, which DuckDB constant-folds to false based on Parquet statistics that exclude NaN.
    """
    return f"if(isfinite({name}) OR isinf({name}), {name}, NULL)"


def unpivot_sql(table: str, key_cols: str) -> str:
    """Build SQL that unpivots the observation columns into ``number`` or ``text`` values, both null if missing."""
    return " UNION ALL ".join(
        f"SELECT {key_cols}, {ordinal} AS place, '{name}' AS column_name, "
        + (
            f"{nan_to_null_sql(name)} AS number, NULL::VARCHAR AS text, 'double' AS data_type"
            if name in MEASUREMENT_COLUMNS
            else f"NULL::DOUBLE AS number, {name} AS text, 'string' AS data_type"
        )
        + f", number IS NULL AND text IS NULL AS missing, if(isfinite(number), number, NULL) AS x FROM {table}"
        for ordinal, name in enumerate(OBSERVATION_COLUMNS, 1)
    )


# CTEs over the historical data: unpivoted ``cells``, ``columns`` with missing counts, and wind direction ``categories``.
HISTORY_PROFILE_CTES = f"""
cells AS ({unpivot_sql("weather_obs", "obs_id, location")}),
columns AS (
    SELECT place, column_name, data_type, count(*) AS n_rows, count(*) FILTER (missing) AS total,
           100 * total > 15 * n_rows AS sparse, min(x) AS lo, max(x) AS hi
    FROM cells GROUP BY place, column_name, data_type),
categories AS (
    SELECT place, column_name, text AS category, count(*) AS n_ones
    FROM cells WHERE column_name IN {WIND_DIRECTION_COLUMNS} AND text IS NOT NULL GROUP BY ALL)"""

_BINNED_CTES = f"""{HISTORY_PROFILE_CTES},
binned AS (
    SELECT obs_id, place, column_name, if(hi = lo, 1, least(10, 1 + floor((10 * (x - lo)) / (hi - lo))))::INT AS bin
    FROM cells JOIN columns USING (place, column_name) WHERE NOT sparse AND x IS NOT NULL)"""

OBSERVATIONS_WITHOUT_NAN = ", ".join(
    f"{nan_to_null_sql(name)} AS {name}" if name in MEASUREMENT_COLUMNS else name
    for name in OBSERVATION_COLUMNS
)

MEASUREMENT_SUMMARY = f"""
WITH {HISTORY_PROFILE_CTES}
SELECT column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM cells WHERE data_type = 'double' GROUP BY column_name"""

PROFILE_BY_LOCATION = f"""
WITH {HISTORY_PROFILE_CTES}
SELECT location, column_name, count(*) AS n_rows, count(*) FILTER (missing) AS n_missing,
       100 * n_missing > 15 * n_rows AS sparse,
       avg(x) AS mean, min(x) AS min_value, quantile_cont(x, 0.5) AS median, max(x) AS max_value
FROM cells WHERE data_type = 'double' GROUP BY location, column_name"""

MISSING_REPORT = f"""
WITH {HISTORY_PROFILE_CTES}
SELECT column_name, total, total / n_rows AS fraction, sparse,
       row_number() OVER (ORDER BY total DESC, column_name)::INT AS missing_rank
FROM columns"""

DISTINCT_LOCATIONS = """
SELECT row_number() OVER (ORDER BY min(obs_id)) AS ordinal, location, min(obs_id) AS first_obs_id, count(*) AS n_rows
FROM weather_obs GROUP BY location"""

ENCODED_SCHEMA = f"""
WITH {HISTORY_PROFILE_CTES},
encoded AS (
    SELECT place, NULL AS category, column_name, data_type, n_rows - total AS non_missing, NULL AS n_ones
    FROM columns
    WHERE column_name NOT IN {("obs_date", "location", *WIND_DIRECTION_COLUMNS)} AND (NOT sparse OR column_name = 'rain_tomorrow')
    UNION ALL
    SELECT place, category, column_name || '_' || category, 'int', n_rows, n_ones
    FROM categories JOIN columns USING (place, column_name) WHERE NOT sparse)
SELECT row_number() OVER (ORDER BY data_type = 'int', place, category)::INT AS ordinal,
       column_name, data_type, non_missing, n_ones
FROM encoded"""

HISTOGRAMS = f"""
WITH {_BINNED_CTES},
bins AS (SELECT column_name, lo, hi, unnest(range(1, 11))::INT AS bin FROM columns WHERE NOT sparse AND lo IS NOT NULL)
SELECT column_name, bin, lo, hi, count(obs_id) AS n_values
FROM bins LEFT JOIN binned USING (column_name, bin) GROUP BY ALL"""

PAIR_GRID = f"""
WITH {_BINNED_CTES}
SELECT a.column_name AS x_column, b.column_name AS y_column, a.bin AS x_bin, b.bin AS y_bin, count(*) AS n_rows
FROM binned a JOIN binned b ON a.obs_id = b.obs_id AND a.place < b.place GROUP BY ALL"""

FIRST_ROWS = f"""
SELECT obs_id, row_number() OVER (ORDER BY obs_id)::INT AS row_no, {OBSERVATIONS_WITHOUT_NAN}
FROM weather_obs QUALIFY row_no <= 1000"""
