"""DuckDB SQL reference queries for the ``sentiment`` results that involve no training."""

from twofold.plans.logits_sql import PREDICTION_EXPRS, batched_metrics_sql
from twofold.plans.sentences_sql import ENCODED_SENTENCES_CTES

_SCORED_CTES = f"""{ENCODED_SENTENCES_CTES},
inputs AS (
    SELECT model_name, sentence_id, place, generate_subscripts(embedding, 1) AS dimension, hidden_size,
           unnest(embedding)::DOUBLE + unnest(position_embeddings[place])::DOUBLE AS x
    FROM entries JOIN subword_vocab USING (model_name, token) JOIN models USING (model_name) WHERE bit = 1),
queried AS (SELECT *, first(x) OVER (PARTITION BY model_name, sentence_id, dimension ORDER BY place) AS x0 FROM inputs),
attention AS (
    SELECT model_name, sentence_id, place, exp(sum(x0 * x / sqrt(hidden_size))) AS a FROM queried GROUP BY ALL),
vectors AS (
    SELECT model_name, sentence_id, dimension, tanh(min(x0) + sum(a * x) / sum(a)) AS value
    FROM queried JOIN attention USING (model_name, sentence_id, place) GROUP BY ALL),
logits AS (
    SELECT model_name, sentence_id, sum(value * head_weights[dimension]) + min(head_bias) AS logit
    FROM vectors JOIN models USING (model_name) GROUP BY ALL),
scored AS (FROM encoded JOIN logits USING (model_name, sentence_id))"""

VECTOR_ELEMENTS = f"""
WITH {_SCORED_CTES} SELECT sentence_id, dimension::INT - 1 AS dimension, value FROM vectors WHERE model_name = 'base'"""

CORPUS_PREDICTIONS = f"""
WITH {_SCORED_CTES} SELECT sentence_id, split, logit, {PREDICTION_EXPRS} FROM scored WHERE model_name = 'base'"""

PREVIEW_OUTPUTS = f"""
WITH {_SCORED_CTES}
SELECT s.split, row_number() OVER (PARTITION BY s.split ORDER BY sentence_id)::INT AS sample_no,
       sentence_id, sentence, s.label, input_ids, attention_mask, logit
FROM scored s JOIN review_sentences USING (sentence_id) WHERE model_name = 'base' QUALIFY sample_no <= 2"""

CHECKPOINT_VALIDATION = f"""
WITH {_SCORED_CTES}, figures AS ({batched_metrics_sql("scored WHERE split = 'val' AND label IN (0, 1)", "model_name")})
SELECT model_name, model_type IN ('bert', 'albert', 'distilbert') AS supported,
       if(supported, coalesce(n_rows, 0), NULL) AS n_rows, if(supported, coalesce(n_batches, 0), NULL) AS n_batches,
       batch_accuracy, batch_loss_sum, row_accuracy, row_loss
FROM encoder_checkpoints LEFT JOIN figures USING (model_name)"""
