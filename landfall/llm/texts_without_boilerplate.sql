WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), counted AS (
    SELECT content, count(DISTINCT source) AS n_sites FROM lines GROUP BY content
), suspects AS (
    SELECT doc_id, source, content FROM lines JOIN counted USING (content)
    WHERE n_sites BETWEEN 3 AND 7 AND len(words) >= 3 AND source IS NOT NULL
), phrases AS (
    SELECT doc_id, words[start:start + 3] AS phrase
    FROM (
        SELECT doc_id, words, unnest(generate_series(1, greatest(len(words) - 3, 1))) AS start
        FROM lines JOIN counted USING (content)
        WHERE content <> '' AND n_sites < 8 AND doc_id IN (SELECT doc_id FROM suspects)
    )
), originals AS (
    SELECT doc_id
    FROM phrases JOIN (SELECT phrase, count(DISTINCT doc_id) AS n_holders FROM phrases GROUP BY phrase) USING (phrase)
    GROUP BY doc_id HAVING 2 * count(*) FILTER (n_holders = 1) > count(*)
), confirmed AS (
    SELECT content FROM suspects JOIN originals USING (doc_id) GROUP BY content HAVING count(DISTINCT source) >= 2
), spread AS (
    SELECT content, content <> '' AND (n_sites >= 8 OR content IN (SELECT content FROM confirmed)) AS is_boilerplate
    FROM counted
), cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
    FROM lines JOIN spread USING (content) GROUP BY ALL
)
SELECT doc_id, cleaned.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
