"""Plain SQL for what the two dedup queries return, for checking them in DuckDB.

They read a view `documents` with one row per doc_id. Both compare words directly and use no hash,
sketch or index, so they share no technique with the operators and suit small corpora only.
"""

NEAR_DUPLICATE_DOCUMENTS = r"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM lowered)
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place <= greatest(n - 3, 1)
),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id != other.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes AS one ON a = one.doc_id JOIN sizes AS other ON b = other.doc_id
    WHERE 100 * common >= 80 * (one.n_shingles + other.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON reached = a
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = r"""
WITH words AS (
    SELECT doc_id, unnest(found) AS word, generate_subscripts(found, 1) AS place, len(found) AS n
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS found FROM documents)
),
runs AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
    ) AS run
    FROM words
),
starts AS (
    SELECT *, place + 12 <= n AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats
    FROM runs
),
judged AS (
    SELECT doc_id, word, place, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM starts
)
SELECT doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
