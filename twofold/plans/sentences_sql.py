"""DuckDB SQL reference queries for ``sentences``.

DuckDB has no Unicode canonical decomposition (NFD), so these queries use ``strip_accents``. The results match for
text without Hangul syllables or spacing marks.
"""

_PUNCTUATION_AND_CJK_CHARS = r"\p{P}[:punct:]\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{323AF}"

_WORDS_CTE = rf"""
worded AS (
    SELECT *, if(split = 'train', 30, 50) AS maxlen, regexp_extract_all(
        strip_accents(lower(regexp_replace(
            regexp_replace(coalesce(sentence, ''), '[\t\n\r]', ' ', 'g'), '[\x{{FFFD}}\p{{Cc}}\p{{Cf}}]', '', 'g'))),
        '[{_PUNCTUATION_AND_CJK_CHARS}]|[^{_PUNCTUATION_AND_CJK_CHARS}\p{{Z}}]+') AS words
    FROM review_sentences)"""

# Defines ``tokenized`` (with a ``tokens`` column) and ``encoded``, with one row per supported checkpoint and sentence.
ENCODED_SENTENCES_CTES = f"""RECURSIVE {_WORDS_CTE},
models AS (FROM encoder_checkpoints WHERE model_type IN ('bert', 'albert', 'distilbert')),
texts AS (SELECT *, unnest((SELECT list(model_name) FROM models)) AS model_name FROM worded),
occurrences AS (
    SELECT model_name, sentence_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts),
cutting AS (
    SELECT DISTINCT model_name, word, word AS rest, []::VARCHAR[] AS pieces FROM occurrences WHERE length(word) <= 100
    UNION ALL
    SELECT model_name, word, substr(rest, max(n) + 1), list_append(pieces, arg_max(token, n))
    FROM (SELECT *, if(len(pieces) = 0, '', '##') || left(rest, n) AS token
          FROM (SELECT *, unnest(generate_series(1, length(rest))) AS n FROM cutting))
    SEMI JOIN subword_vocab USING (model_name, token)
    GROUP BY model_name, word, rest, pieces),
cut_texts AS (
    SELECT model_name, sentence_id, flatten(list(coalesce(pieces, [unk_token]) ORDER BY place)) AS all_pieces
    FROM occurrences JOIN models USING (model_name) LEFT JOIN (FROM cutting WHERE rest = '') USING (model_name, word)
    GROUP BY ALL),
tokenized AS (
    SELECT *, coalesce(all_pieces, []) AS tokens, len(list_filter(tokens, lambda t: t = unk_token)) AS n_unknown
    FROM texts JOIN models USING (model_name) LEFT JOIN cut_texts USING (model_name, sentence_id)),
entries AS (
    SELECT *, if(place <= len(framed), 1, 0) AS bit, coalesce(framed[place], pad_token) AS token
    FROM (SELECT model_name, sentence_id, split, label, pad_token, unnest(generate_series(1, maxlen)) AS place,
                 ['[CLS]'] || tokens[1 : maxlen - 2] || ['[SEP]'] AS framed
          FROM tokenized)),
encoded AS (
    SELECT model_name, sentence_id, split, label,
           list(token_id ORDER BY place) AS input_ids, list(bit ORDER BY place) AS attention_mask
    FROM entries JOIN subword_vocab USING (model_name, token) GROUP BY ALL)"""

WORDS = f"WITH {_WORDS_CTE} SELECT sentence_id, words, len(words)::INT AS n_words FROM worded"

SUBWORDS = f"""
WITH {ENCODED_SENTENCES_CTES}
SELECT sentence_id, tokens, len(tokens)::INT AS n_tokens, n_unknown::INT AS n_unknown
FROM tokenized WHERE model_name = 'base'"""

BASE_ENCODING = f"WITH {ENCODED_SENTENCES_CTES} SELECT * EXCLUDE (model_name) FROM encoded WHERE model_name = 'base'"

ENCODING_PER_CHECKPOINT = (
    f"WITH {ENCODED_SENTENCES_CTES} SELECT * EXCLUDE (split, label) FROM encoded"
)

WHOLE_WORD_ENCODING = f"""
WITH {_WORDS_CTE}, base AS (FROM subword_vocab WHERE model_name = 'base'),
entries AS (
    SELECT *, if(place <= len(framed), 1, 0) AS bit, coalesce(framed[place], '[PAD]') AS token
    FROM (SELECT sentence_id, len(words) > maxlen - 2 AS truncated, unnest(generate_series(1, maxlen)) AS place,
                 ['[CLS]'] || words[1 : maxlen - 2] || ['[SEP]'] AS framed
          FROM worded))
SELECT sentence_id, list(token ORDER BY place) AS tokens,
       list(coalesce(token_id, (SELECT token_id FROM base WHERE token = '[UNK]')) ORDER BY place) AS input_ids,
       list(bit ORDER BY place) AS attention_mask, truncated
FROM entries LEFT JOIN base USING (token) GROUP BY sentence_id, truncated"""

LENGTH_REPORT = f"""
WITH {ENCODED_SENTENCES_CTES}
SELECT split, count(*) AS n_sentences, sum(n)::BIGINT AS n_tokens, sum(n_unknown)::BIGINT AS n_unknown,
       max(n)::INT AS max_tokens, count(*) FILTER (n > room) AS truncated_sentences,
       sum(n - least(n, room))::BIGINT AS lost_tokens, sum(room - least(n, room))::BIGINT AS padding_tokens
FROM (SELECT *, len(tokens) AS n, maxlen - 2 AS room FROM tokenized WHERE model_name = 'base') GROUP BY split"""

VALIDATION_BATCHES = f"""
WITH {ENCODED_SENTENCES_CTES}
SELECT batch_id, count(*)::INT AS n_rows, list(sentence_id ORDER BY sentence_id) AS sentence_ids,
       list(label ORDER BY sentence_id) AS labels, flatten(list(input_ids ORDER BY sentence_id)) AS input_ids,
       flatten(list(attention_mask ORDER BY sentence_id)) AS attention_mask
FROM (SELECT *, (row_number() OVER (ORDER BY sentence_id) - 1) // 32 AS batch_id
      FROM encoded WHERE model_name = 'base' AND split = 'val' AND label IN (0, 1))
GROUP BY batch_id"""
