"""DuckDB SQL batch queries for the expected final output of the ``streams`` jobs."""

from twofold.plans.landing_sql import REJECTED_LINES, TYPED_OBSERVATIONS
from twofold.plans.profiles_sql import HISTORY_PROFILE_CTES, unpivot_sql
from twofold.plans.scores_sql import CONFUSION_COUNTS, VALID_SCORES_CTE
from twofold.sources.catalog import OBSERVATION_COLUMNS

INGEST_COUNTS = f"""
WITH typed AS ({TYPED_OBSERVATIONS}), quarantine AS ({REJECTED_LINES})
SELECT l.file_name, count(t.line_id) AS accepted, count(q.line_id) AS rejected,
       count(*) FILTER (rain_tomorrow = 'Yes') AS rainy_labels,
       23 * accepted - {" - ".join(f"count({name})" for name in OBSERVATION_COLUMNS)} AS missing_values
FROM weather_csv_lines l LEFT JOIN typed t ON l.line_id = t.line_id LEFT JOIN quarantine q ON l.line_id = q.line_id
GROUP BY l.file_name HAVING accepted + rejected > 0"""

DAILY_MISSING_REPORT = f"""
SELECT issued_at::DATE AS issue_day, column_name, count(*) AS deliveries, count(*) FILTER (missing) AS total,
       total / deliveries AS fraction, 100 * total > 15 * deliveries AS sparse
FROM ({unpivot_sql("(SELECT DISTINCT * FROM weather_feed)", "issued_at")}) GROUP BY issue_day, column_name"""

SCALER_STATISTICS = f"""
WITH {HISTORY_PROFILE_CTES}
SELECT column_name, count(x) AS n_values, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS scale,
       min(x) AS min_value, max(x) AS max_value
FROM cells WHERE data_type = 'double' GROUP BY column_name"""

DAILY_SCORE_METRICS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, split, scored_at::DATE AS score_day, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy,
       count(*) FILTER (score >= 0.8) AS alerts, coalesce(avg(label) FILTER (score >= 0.8), 0) AS alert_precision
FROM usable GROUP BY model_name, split, score_day"""
