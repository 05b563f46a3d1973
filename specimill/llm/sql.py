"""DuckDB SQL reference implementations of selected queries, used by tests to verify results."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ')
        FOR i IN range(1, if(len(words) = 0, 1, greatest(2, len(words) - 3)))]) AS shingles
    FROM worded),
held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
degrees AS (SELECT here AS doc_id, count(*) AS others FROM links WHERE here != there GROUP BY here),
reached AS (
    SELECT doc_id, doc_id AS here FROM sets
    UNION
    SELECT doc_id, there FROM reached JOIN links USING (here))
SELECT doc_id, len(shingles) AS n_shingles, min(here) AS component_id, count(*) AS component_size,
    coalesce(others, 0) AS n_links
FROM sets JOIN reached USING (doc_id) LEFT JOIN degrees USING (doc_id)
GROUP BY doc_id, len(shingles), others
"""
