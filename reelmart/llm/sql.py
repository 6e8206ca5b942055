"""DuckDB SQL reference implementations of the queries with a fixed expected result. Not designed to scale."""

JACCARD_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
),
elements AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN elements USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT own, other
    FROM (SELECT a.doc_id own, b.doc_id other, count(*) n FROM elements a JOIN elements b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = own JOIN sizes y ON y.doc_id = other
    WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)
),
reached (doc_id, found) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reached JOIN links ON found = own
)
SELECT doc_id, n_shingles, min(found) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

SUFFIX_DEDUP = """
WITH split AS (SELECT doc_id, regexp_extract_all(hex(coalesce(text, '')), '..') AS bytes FROM documents),
places AS (
    SELECT *, CASE WHEN place + 49 <= size THEN string_agg(byte, '')
        OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) END AS following
    FROM (SELECT doc_id, len(bytes) AS size, generate_subscripts(bytes, 1) AS place, unnest(bytes) AS byte FROM split)
),
marked AS (
    SELECT doc_id, place, byte, bool_or(coalesce(first < doc_id, false))
        OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM places LEFT JOIN (SELECT following, min(doc_id) AS first FROM places GROUP BY following) USING (following)
),
runs AS (SELECT *, removed > lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
