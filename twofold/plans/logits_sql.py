"""DuckDB reference queries for ``logits``."""

import math

# DuckDB has no log1p, so use a Taylor series for small x, where ln(1 + x) would lose precision.
ROW_LOSS = """(greatest((1 - 2 * label) * logit, 0) + if(abs(logit) > 10,
    exp(-abs(logit)) - exp(-2 * abs(logit)) / 2 + exp(-3 * abs(logit)) / 3, ln(1 + exp(-abs(logit)))))"""
ROW_CORRECT = "((logit > 0) = (label = 1))::INT"
PREDICTION_EXPRS = """
    if(logit < 0, exp(-abs(logit)), 1) / (1 + exp(-abs(logit))) AS probability, (logit > 0)::INT AS prediction"""

_LOGGED_CTE = """
logged AS (
    SELECT DISTINCT run_id, epoch, sentence_id, label, if(isfinite(logit), logit, NULL) AS logit,
           coalesce(label IN (0, 1) AND isfinite(logit), false) AS usable
    FROM validation_logits)"""


def batched_metrics_sql(source: str, group_cols: str) -> str:
    """Build SQL for validation metrics per group, using batches of 32 in ``sentence_id`` order.

    ``whole_hits`` is the sum of the batch accuracies, scaled by lcm(1, ..., 32) to make it an exact integer.
    """
    return f"""
    SELECT {group_cols}, sum(n)::BIGINT AS n_rows, count(*) AS n_batches, avg(hits / n) AS batch_accuracy,
           sum(loss / n) AS batch_loss_sum, sum(hits) / sum(n) AS row_accuracy, sum(loss) / sum(n) AS row_loss,
           sum(hits * ({math.lcm(*range(1, 33))} // n)) AS whole_hits
    FROM (SELECT {group_cols}, count(*) AS n, sum({ROW_CORRECT}) AS hits, sum({ROW_LOSS}) AS loss
          FROM (SELECT *, (row_number() OVER (PARTITION BY {group_cols} ORDER BY sentence_id) - 1) // 32 AS batch
                FROM {source})
          GROUP BY {group_cols}, batch)
    GROUP BY {group_cols}"""


_EPOCHS_CTES = f"{_LOGGED_CTE}, epochs AS ({batched_metrics_sql('logged WHERE usable', 'run_id, epoch')})"

LOGIT_PREDICTIONS = f"""
WITH {_LOGGED_CTE} SELECT run_id, epoch, sentence_id, {PREDICTION_EXPRS}, if(usable, {ROW_LOSS}, NULL) AS loss FROM logged"""

ACCURACY_AND_LOSS = f"""
WITH {_LOGGED_CTE}
SELECT run_id, epoch, count(*) FILTER (usable) AS n_rows, count(*) FILTER (NOT usable) AS n_skipped,
       avg({ROW_CORRECT}) FILTER (usable) AS accuracy, avg({ROW_LOSS}) FILTER (usable) AS mean_loss
FROM logged GROUP BY run_id, epoch"""

BATCHED_EVALUATION = f"""
WITH {_EPOCHS_CTES} SELECT run_id, epoch, n_rows, n_batches, batch_accuracy, batch_loss_sum FROM epochs"""

BEST_EPOCHS = f"""
WITH {_EPOCHS_CTES},
marked AS (
    SELECT *, whole_hits > 0 AND NOT EXISTS (
        FROM epochs earlier
        WHERE earlier.run_id = e.run_id AND earlier.epoch < e.epoch
          AND earlier.whole_hits * e.n_batches >= e.whole_hits * earlier.n_batches) AS improved
    FROM epochs e)
SELECT run_id, epoch, batch_accuracy AS accuracy,
       max(batch_accuracy) OVER (PARTITION BY run_id ORDER BY epoch) AS best_accuracy, improved,
       improved AND epoch = max(epoch) FILTER (improved) OVER (PARTITION BY run_id) AS is_best
FROM marked"""

MISCLASSIFIED_SENTENCES = f"""
WITH {_LOGGED_CTE}, last_epochs AS (FROM logged QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
SELECT sentence_id, split, sentence, label FROM review_sentences
WHERE sentence_id IN (SELECT sentence_id FROM last_epochs WHERE usable AND {ROW_CORRECT} = 0)"""
