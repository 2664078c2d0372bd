"""DuckDB SQL reference queries for the ``splits`` results that involve no randomness."""

from twofold.plans.profiles_sql import HISTORY_PROFILE_CTES

STRATIFIED_FOLDS = """
WITH labelled AS (
    SELECT obs_id, rain_tomorrow, min(obs_id) OVER (PARTITION BY rain_tomorrow) AS first_id,
           row_number() OVER (PARTITION BY rain_tomorrow ORDER BY obs_id) AS turn
    FROM weather_obs WHERE rain_tomorrow IS NOT NULL),
places AS (SELECT rain_tomorrow, (row_number() OVER (ORDER BY first_id, obs_id) - 1) % 3 AS fold FROM labelled),
quota AS (SELECT *, row_number() OVER (PARTITION BY rain_tomorrow ORDER BY fold) AS turn FROM places)
SELECT obs_id, rain_tomorrow, fold::INT AS fold FROM labelled JOIN quota USING (rain_tomorrow, turn)"""

FOLD_SCALER_STATISTICS = f"""
WITH {HISTORY_PROFILE_CTES}, folds AS ({STRATIFIED_FOLDS}),
offered AS (SELECT unnest([0, 1, 2]) AS held_out, * FROM cells JOIN folds USING (obs_id) WHERE data_type = 'double'),
lent AS (SELECT held_out AS fold, column_name, if(held_out = offered.fold, NULL, x) AS x FROM offered)
SELECT fold, column_name, count(x) AS n_values, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM lent GROUP BY fold, column_name"""

SPLIT_COUNTS = """
SELECT split, count(*) AS n_rows, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       n_rows - positives - negatives AS unlabelled, positives / nullif(positives + negatives, 0) AS positive_share,
       ceil((positives + negatives) / 32)::BIGINT AS n_batches
FROM review_sentences GROUP BY split"""
