WITH counted AS (
    SELECT *, len(regexp_extract_all(regexp_replace(line_text, '(?s)\\.', '', 'g'), '"')) AS quotes FROM csv_lines
), ended AS (
    SELECT *, sum(quotes) OVER (PARTITION BY file_path ORDER BY line_no) % 2 = 0 AS ends_record FROM counted
), numbered AS (
    SELECT *, 1 + count(*) FILTER (WHERE ends_record) OVER (
        PARTITION BY file_path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS record_no
    FROM ended
)
SELECT file_path, record_no, min(line_no) AS first_line_no, count(*) AS line_count,
    string_agg(line_text, chr(10) ORDER BY line_no) AS record_text, bool_or(ends_record) AS complete
FROM numbered GROUP BY ALL
