WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, size, array_to_string(ahead[:size], ' ') AS ngram
    FROM (
        SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
        FROM words
    ), (VALUES (3), (5), (7), (10)) sizes(size)
    WHERE len(ahead) >= size
), covered AS (
    SELECT DISTINCT doc_id, size, unnest(range(place, place + size)) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, ngram) > 1)
), ngram_totals AS (
    SELECT doc_id, count(*) FILTER (size = 3) AS n_repeat_words,
        sum(length(word)) FILTER (size = 3) AS in_3, sum(length(word)) FILTER (size = 5) AS in_5,
        sum(length(word)) FILTER (size = 7) AS in_7, sum(length(word)) FILTER (size = 10) AS in_10
    FROM covered JOIN words USING (doc_id, place) GROUP BY ALL
), line_totals AS (
    SELECT doc_id, sum(copies - 1) AS n_dup_lines, sum(copies * characters) AS in_lines
    FROM (
        SELECT doc_id, line, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS characters, count(*) AS copies
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts) GROUP BY ALL
    )
    WHERE copies > 1 AND characters > 0 GROUP BY ALL
), measures AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
        coalesce(n_dup_lines, 0)::BIGINT AS dup_lines, coalesce(n_repeat_words, 0) AS repeat_words,
        n_words < 50 OR 100 * repeat_words > 50 * n_words AS base_failed,
        coalesce(in_lines, 0) / greatest(word_chars, 1) AS line_coverage,
        coalesce(in_3, 0) / greatest(word_chars, 1) AS ngram_coverage_3,
        coalesce(in_5, 0) / greatest(word_chars, 1) AS ngram_coverage_5,
        coalesce(in_7, 0) / greatest(word_chars, 1) AS ngram_coverage_7,
        coalesce(in_10, 0) / greatest(word_chars, 1) AS ngram_coverage_10
    FROM texts LEFT JOIN ngram_totals USING (doc_id) LEFT JOIN line_totals USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, dup_lines AS n_dup_lines, repeat_words AS n_repeat_words, base_failed,
    NOT base_failed AND line_coverage <= 0.4 AND ngram_coverage_3 <= 0.5 AND ngram_coverage_5 <= 0.4
        AND ngram_coverage_7 <= 0.35 AND ngram_coverage_10 <= 0.3 AS kept,
    line_coverage, ngram_coverage_3, ngram_coverage_5, ngram_coverage_7, ngram_coverage_10
FROM measures
