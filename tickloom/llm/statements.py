"""DuckDB reference queries for two corpus jobs, not optimised for scale.

Tests compare the jobs' output with these queries. Each input table must be registered as a view
with the same name.
"""

_LOWERCASE_TEXT_SQL = """translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                             'abcdefghijklmnopqrstuvwxyz')"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
), sets AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sets a ON a.doc_id = one JOIN sets b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sets JOIN reachable USING (doc_id)
GROUP BY ALL
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT *, list(word) OVER ten AS ahead
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                 len(words) AS n
          FROM texts)
    WINDOW ten AS (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), tested AS (
    SELECT DISTINCT id AS item_id, ahead AS wanted, len(ahead) AS width
    FROM windows WHERE is_item AND place <= greatest(n - 9, 1)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT id, place, width, ahead[1:width] AS wanted
          FROM windows, (SELECT DISTINCT width FROM tested) WHERE NOT is_item)
    JOIN tested USING (wanted, width)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
"""
