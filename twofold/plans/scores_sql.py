"""DuckDB SQL reference queries for the exact results of ``scores``."""

VALID_SCORES_CTE = (
    "usable AS (SELECT * FROM rain_scores WHERE label IN (0, 1) AND isfinite(score))"
)

CONFUSION_COUNTS = """
       count(*) FILTER (label = 1 AND score > 0.5) AS tp, count(*) FILTER (label = 0 AND score > 0.5) AS fp,
       count(*) FILTER (label = 1 AND score <= 0.5) AS fn, count(*) FILTER (label = 0 AND score <= 0.5) AS tn"""


def _rank_sum_auc_sql(group_cols: str) -> str:
    """Build a query for confusion counts and ROC AUC per group, computing AUC from the positives' mid-ranks."""
    return f"""
    SELECT {group_cols}, {CONFUSION_COUNTS}, tp + fn AS positives, fp + tn AS negatives,
           (sum(label * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score)
                    + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank FROM usable)
    GROUP BY {group_cols}"""


CLASSIFICATION_REPORT = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, split, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM usable GROUP BY model_name, split"""

THRESHOLD_SWEEP = f"""
WITH {VALID_SCORES_CTE}, cuts AS (SELECT *, unnest(range(0, 101, 5))::INT AS cut_percent FROM usable)
SELECT model_name, split, cut_percent, count(*) FILTER (score >= cut_percent / 100) AS flagged,
       count(*) FILTER (score >= cut_percent / 100 AND label = 1) AS true_positives,
       true_positives / greatest(flagged, 1) AS "precision", true_positives / greatest(sum(label), 1) AS recall
FROM cuts GROUP BY model_name, split, cut_percent"""

ROC_AREAS = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, split, positives, negatives, auc, if(auc IS NULL, NULL, 0.5::DOUBLE) AS no_skill_auc
FROM ({_rank_sum_auc_sql("model_name, split")})"""

METRICS_BY_LOCATION = f"""
WITH {VALID_SCORES_CTE}
SELECT model_name, location, positives + negatives AS n_rows, positives, (tp + tn) / n_rows AS accuracy,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, auc
FROM ({_rank_sum_auc_sql("model_name, split, location")}) WHERE split = 'test'"""

ROC_CURVES = f"""
WITH {VALID_SCORES_CTE},
counts AS (
    SELECT model_name, curve, if(curve = 'model', score, 0) AS threshold, sum(label) AS pos, sum(1 - label) AS neg
    FROM (SELECT *, unnest(['model', 'no_skill']) AS curve FROM usable WHERE split = 'test') GROUP BY ALL),
points AS (
    SELECT model_name, curve, threshold,
           sum(neg) OVER downwards / nullif(sum(neg) OVER whole, 0) AS fpr,
           sum(pos) OVER downwards / nullif(sum(pos) OVER whole, 0) AS tpr,
           row_number() OVER downwards = 1 OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER downwards AS kept
    FROM counts
    WINDOW whole AS (PARTITION BY model_name, curve),
           downwards AS (PARTITION BY model_name, curve ORDER BY threshold DESC)),
kept_points AS (SELECT * FROM points WHERE kept AND fpr IS NOT NULL AND tpr IS NOT NULL)
SELECT model_name, curve, row_number() OVER (PARTITION BY model_name, curve ORDER BY threshold DESC) AS point_no,
       threshold, fpr, tpr
FROM kept_points
UNION ALL
SELECT DISTINCT model_name, curve, 0, NULL, 0, 0 FROM kept_points"""

PRECISION_RECALL_CURVES = f"""
WITH {VALID_SCORES_CTE}
SELECT DISTINCT model_name, score AS threshold, avg(label) OVER downwards AS "precision",
       sum(label) OVER downwards / sum(label) OVER whole AS recall
FROM usable WHERE split = 'train'
WINDOW whole AS (PARTITION BY model_name), downwards AS (PARTITION BY model_name ORDER BY score DESC)
QUALIFY score >= min(score) FILTER (label = 1) OVER whole"""
