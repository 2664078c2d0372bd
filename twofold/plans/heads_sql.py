"""DuckDB reference queries for the non-iterative plans in ``heads``."""

POOLED_STATES = """
SELECT example_id, split, label, coalesce(len(hidden), 0)::INT AS n_positions,
       if(len(hidden[1]) = 16 AND len(list_filter(hidden[1], lambda x: isfinite(x))) = 16, hidden[1], NULL) AS vector
FROM encoder_states"""

_SCORED_CTES = f"""
base AS (FROM encoder_checkpoints WHERE model_name = 'base'),
scored AS (
    SELECT *, list_sum(list_transform(vector, lambda x, i: x::DOUBLE * weights[i])) + bias AS logit
    FROM (SELECT *, (SELECT head_weights FROM base) AS weights, (SELECT head_bias FROM base) AS bias
          FROM ({POOLED_STATES})))"""

HEAD_LOGITS = f"WITH {_SCORED_CTES} SELECT example_id, logit, (logit > 0)::INT AS prediction FROM scored"

HEAD_GRADIENT = f"""
WITH {_SCORED_CTES},
terms AS (
    SELECT unnest(range(17)) AS parameter_no, unnest(list_append(vector, 1)) * (1 / (1 + exp(-logit)) - label) AS term
    FROM scored WHERE split = 'train' AND label IN (0, 1) AND vector IS NOT NULL)
SELECT parameter_no::INT AS parameter_no, avg(term) AS gradient, count(term) AS n_rows
FROM range(17) parameters(parameter_no) LEFT JOIN terms USING (parameter_no) GROUP BY parameter_no"""
