WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
), starts AS (
    SELECT DISTINCT run_id, line_no, logged_at, regexp_replace(message, '^ *→ Extracting table: ', '') AS source_table
    FROM run_log WHERE regexp_matches(message, '^ *→ Extracting table: ')
), lists AS (
    SELECT run_id, regexp_extract(message, '(?s)^\[.*?\] Extracting [0-9]+ table\(s\): \[(.*)\]$', 1) AS names
    FROM run_log
), announced AS (
    SELECT DISTINCT run_id, unnest(regexp_extract_all(names, '''([^'']*)''', 1)) AS source_table FROM lists
)
SELECT run_id, source_table, count(starts.line_no) > 0 AS started, run_state
FROM announced
ANTI JOIN writes USING (run_id, source_table)
LEFT JOIN starts USING (run_id, source_table)
LEFT JOIN job_runs USING (run_id)
GROUP BY run_id, source_table, run_state
