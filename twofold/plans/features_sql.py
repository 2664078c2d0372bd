"""DuckDB reference queries for ``features``."""

from twofold.plans.profiles_sql import (
    HISTORY_PROFILE_CTES,
    OBSERVATIONS_WITHOUT_NAN,
    unpivot_sql,
    nan_to_null_sql,
)
from twofold.sources.catalog import WIND_DIRECTION_COLUMNS, MEASUREMENT_COLUMNS

_DELIVERIES = "(SELECT DISTINCT * FROM weather_feed)"
_FEED_CELLS_CTE = f"feed_cells AS ({unpivot_sql(_DELIVERIES, 'delivery_id, obs_id')})"


def _features(source: str, key_cols: str) -> str:
    """Build SQL for ``features`` and ``n_unseen`` per key of an unpivoted table, using the encoding fitted on history."""
    return f"""
    WITH kept AS (SELECT s.* FROM {source} s JOIN columns USING (place) WHERE NOT sparse),
    entries AS (
        SELECT {key_cols}, place, NULL AS category, false AS unseen,
               CASE text WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 ELSE x END AS entry
        FROM kept WHERE data_type = 'double' OR column_name = 'rain_today'
        UNION ALL
        SELECT {key_cols}, 100 + place, category, NOT bool_or(text = category) OVER (PARTITION BY {key_cols}, place),
               if(text = category, 1, 0)
        FROM kept JOIN categories USING (place))
    SELECT {key_cols}, if(count(entry) = count(*), list(entry ORDER BY place, category), NULL) AS features,
           (count(DISTINCT place) FILTER (unseen))::INT AS n_unseen
    FROM entries GROUP BY {key_cols}"""


def _binarize_label_sql(label_col: str) -> str:
    classes = f"(SELECT list_sort(list_distinct(list({label_col}))) FROM flags)"
    return f"""(
        SELECT CASE WHEN {label_col} IS NULL THEN NULL
                    WHEN len(classes) <= 2 THEN [if({label_col} = classes[2], 1, 0)]
                    ELSE list_transform(classes, lambda c: if({label_col} = c, 1, 0)) END
        FROM (SELECT {classes} AS classes))"""


PRUNED_SCHEMA = f"""
WITH {HISTORY_PROFILE_CTES},
kept AS (
    SELECT 0 AS place, 'obs_id' AS column_name, 'bigint' AS data_type, count(*) AS n_rows, 0 AS total FROM weather_obs
    UNION ALL
    SELECT place, column_name, data_type, n_rows, total FROM columns WHERE NOT sparse OR column_name = 'rain_tomorrow')
SELECT column_name, row_number() OVER (ORDER BY place)::INT AS ordinal, data_type, n_rows, n_rows - total AS non_missing
FROM kept"""

COMPLETE_OBSERVATIONS = f"""
SELECT * EXCLUDE (obs_date, location) FROM weather_obs
WHERE rain_today IS NOT NULL AND rain_tomorrow IS NOT NULL
  AND {" AND ".join(f"{nan_to_null_sql(name)} IS NOT NULL" for name in MEASUREMENT_COLUMNS)}"""

DIRECTION_INDICATORS = f"""
WITH {HISTORY_PROFILE_CTES}
SELECT obs_id, list(if(text = category, 1, 0) ORDER BY place, category) AS indicators,
       coalesce(list(column_name || '_' || category ORDER BY place) FILTER (text = category), []) AS active
FROM cells JOIN categories USING (place, column_name) GROUP BY obs_id"""

FLAG_CODES = f"""
WITH flags AS (SELECT obs_id, coalesce(rain_today, 'nan') AS today_text, rain_tomorrow FROM weather_obs)
SELECT obs_id, today_text, {_binarize_label_sql("today_text")} AS today_code, {_binarize_label_sql("rain_tomorrow")} AS tomorrow_code
FROM flags"""

SCALED_MEASUREMENTS = f"""
WITH {HISTORY_PROFILE_CTES}, {_FEED_CELLS_CTE},
scaling AS (SELECT column_name, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale FROM cells GROUP BY 1),
all_cells AS (
    SELECT 'history' AS origin, obs_id AS row_id, column_name, x FROM cells
    UNION ALL SELECT 'feed', delivery_id, column_name, x FROM feed_cells)
SELECT origin, row_id,
       {", ".join(f"max((x - mean) / scale) FILTER (column_name = '{name}') AS {name}" for name in MEASUREMENT_COLUMNS)}
FROM all_cells JOIN scaling USING (column_name) GROUP BY origin, row_id"""

# The prepared table, excluding the randomly assigned ``split`` column.
PREPARED_ROWS = f"""
WITH {HISTORY_PROFILE_CTES}, prepared AS ({_features("cells", "obs_id")})
SELECT obs_id, features, if(rain_tomorrow = 'Yes', 1, 0) AS label
FROM prepared JOIN weather_obs USING (obs_id) WHERE features IS NOT NULL AND rain_tomorrow IN ('Yes', 'No')"""

DELIVERY_FEATURES = f"""
WITH {HISTORY_PROFILE_CTES}, {_FEED_CELLS_CTE} SELECT * FROM ({_features("feed_cells", "delivery_id, obs_id")})"""

CATEGORY_COVERAGE = f"""
WITH {HISTORY_PROFILE_CTES}, {_FEED_CELLS_CTE},
known AS (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY category)::INT - 1 AS category_index FROM categories),
arriving AS (
    SELECT column_name, text AS category, count(*) AS n
    FROM feed_cells WHERE column_name IN {WIND_DIRECTION_COLUMNS} AND text IS NOT NULL GROUP BY ALL)
SELECT column_name, category, coalesce(n_ones, 0) AS history_rows, coalesce(n, 0) AS feed_deliveries, category_index
FROM known FULL JOIN arriving USING (column_name, category)"""

DELIVERIES_WITH_STORED_FLAGS = f"""
SELECT delivery_id, f.obs_id, f.rain_today, f.rain_tomorrow, h.obs_id IS NOT NULL AS known,
       h.rain_today AS stored_today, h.rain_tomorrow AS stored_tomorrow,
       known AND f.rain_tomorrow IS DISTINCT FROM h.rain_tomorrow AS label_changed
FROM {_DELIVERIES} f LEFT JOIN weather_obs h ON f.obs_id = h.obs_id"""

LATEST_DELIVERIES = f"""
SELECT obs_id, delivery_id, {OBSERVATIONS_WITHOUT_NAN} FROM weather_feed
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY issued_at DESC, delivery_id DESC) = 1"""

MERGED_HISTORY = f"""
WITH latest AS ({LATEST_DELIVERIES})
SELECT obs_id, if(obs_id IN (SELECT obs_id FROM weather_obs), 'updated', 'inserted') AS outcome,
       * EXCLUDE (obs_id, delivery_id)
FROM latest
UNION ALL
SELECT obs_id, 'kept', {OBSERVATIONS_WITHOUT_NAN} FROM weather_obs ANTI JOIN latest USING (obs_id)"""
