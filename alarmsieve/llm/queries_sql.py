"""DuckDB reference queries for testing the parts of the corpus jobs that SQL can express."""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), triples AS (
    SELECT doc_id, place, word, lead(word) OVER w AS second, lead(word, 2) OVER w AS third
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), windows AS (
    SELECT doc_id, place, count(*) OVER (PARTITION BY doc_id, word, second, third) AS uses
    FROM triples WHERE third IS NOT NULL
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM windows, range(3) AS steps(step) WHERE uses > 1 GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""
