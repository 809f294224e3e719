WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
)
SELECT run_id, count(*) AS line_count, count(row_count) AS write_count,
    CAST(coalesce(sum(row_count), 0) AS BIGINT) AS rows_written, max(lines.logged_at) AS last_logged_at,
    CASE
        WHEN bool_or(starts_with(message, '[') AND ends_with(message, '] Extraction complete.')) THEN 'complete'
        WHEN bool_or(starts_with(message, 'ERROR')) THEN 'failed'
        ELSE 'open'
    END AS progress
FROM (SELECT DISTINCT * FROM run_log) lines LEFT JOIN writes USING (run_id, line_no)
GROUP BY run_id
