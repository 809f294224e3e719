WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
), starts AS (
    SELECT DISTINCT run_id, line_no, logged_at, regexp_replace(message, '^ *→ Extracting table: ', '') AS source_table
    FROM run_log WHERE regexp_matches(message, '^ *→ Extracting table: ')
)
SELECT run_id, w.line_no, source_table, s.line_no AS start_line_no, row_count,
    (epoch_us(w.logged_at) - epoch_us(s.logged_at)) // 1000 AS duration_ms
FROM writes w JOIN starts s USING (run_id, source_table)
WHERE s.line_no < w.line_no AND s.logged_at BETWEEN w.logged_at - INTERVAL 60 MINUTE AND w.logged_at
QUALIFY row_number() OVER (PARTITION BY run_id, w.line_no ORDER BY s.line_no DESC) = 1
