"""Brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

_LOWER_CASE_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
bytes AS (
    SELECT doc_id, place, digits[2 * place + 1 : 2 * place + 200] AS ahead
    FROM (SELECT *, unnest(range(length(digits) // 2)) AS place FROM texts)
),
starts AS (
    SELECT *, length(ahead) = 200
              AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM bytes
),
marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS gone
    FROM starts
),
runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASE_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 1], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words), 2))) AS place FROM texts)
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

COMMON_LINES = rf"""
WITH numbered AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
keyed AS (
    SELECT *, regexp_replace({_LOWER_CASE_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM numbered
),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 5
              AND doc_id < max(doc_id) OVER (PARTITION BY key) AS gone
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT gone), ''))
           AS kept_sha256
FROM judged
GROUP BY doc_id
"""

_BENCHMARK_WORDS_SQL = (
    rf"regexp_extract_all({_LOWER_CASE_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_BENCHMARK_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_BENCHMARK_WORDS_SQL} AS words, least(len(words), 13) AS size
    FROM benchmark
),
windows AS (
    SELECT item_id, array_to_string(words[place + 1 : place + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS place FROM items WHERE size > 0)
),
runs AS (
    SELECT doc_id, place, size, array_to_string(words[place + 1 : place + size], ' ') AS passage
    FROM (
        SELECT *, unnest(range(len(words) - size + 1)) AS place
        FROM texts, (SELECT DISTINCT size FROM items WHERE size > 0)
    )
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM runs JOIN windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id
"""
