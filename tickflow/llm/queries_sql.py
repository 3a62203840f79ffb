"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT row_no, word, place, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeats FROM phrases
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM covered WHERE NOT removed GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)
"""
