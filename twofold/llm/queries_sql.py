"""Brute-force DuckDB reference queries for the parts of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = """regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\\x20\\x09-\\x0D]+')"""

_COMPONENTS_CTE = """
reached(id, root) AS (
    SELECT id, id FROM nodes UNION SELECT links.id, root FROM links JOIN reached ON other = reached.id),
components AS (SELECT id, min(root) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id AS id, {_WORDS_SQL} AS words FROM documents),
nodes AS (
    SELECT id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct(list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])) END AS pairs
    FROM split),
shingles AS (SELECT id, len(pairs) AS size, unnest(pairs) AS shingle FROM nodes),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
{_COMPONENTS_CTE}
SELECT id AS doc_id, len(pairs) AS n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)"""

NEAR_DUPLICATE_EMBEDDINGS = f"""
WITH RECURSIVE
nodes AS (SELECT vec_id AS id, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
        AND len(list_filter(vector, lambda x: x <> 0)) > 0),
links AS MATERIALIZED (
    SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.id <> b.id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END),
{_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = components.id) AS n_links,
    component_id, id = component_id AS kept
FROM components"""

RULE_VERDICTS = """
WITH rules(verdict, host, path) AS (VALUES
    ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
    ('block', 'net', '/es/'), ('block', 'net', '/fr/')),
parts AS (
    SELECT page_id, regexp_extract(url, '://[^/?#]*([^?#]*)', 1) AS path, translate(
        regexp_extract(url, '://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""
