"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Suitable for small tables only."""

DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

QUALITY_RULES_SQL = r"""
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
        string_split(body, chr(10)) AS all_lines,
        [line FOR line IN all_lines IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS worded_lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place, unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS words
    FROM docs
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) AS steps(step) GROUP BY doc_id
), lines AS (
    SELECT *, regexp_replace(regexp_replace(lower(line), '[^\pL\pM\pN]+', '', 'g'), '\p{Nd}+', '0', 'g') AS plain
    FROM (SELECT doc_id, source, unnest(all_lines) AS line FROM docs)
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, plain) AS n,
        count(DISTINCT doc_id) FILTER (plain != '') OVER (PARTITION BY source) AS host_size,
        plain != '' AND (n > 20 OR n >= 5 AND 10 * n > host_size) AS removed
    FROM lines
), stripped AS (
    SELECT doc_id, count(*) FILTER (removed) AS n_removed_lines,
        CAST(coalesce(sum(length(line) + 1) FILTER (NOT removed) - 1, 0) AS BIGINT) AS clean_chars
    FROM counted GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(worded_lines) - len(list_distinct(worded_lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND (n_removed_lines = 0 OR clean_chars >= greatest(100, 0.3 * length(body))) AS kept,
    n_removed_lines, clean_chars
FROM docs JOIN stripped USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
