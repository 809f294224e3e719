WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
)
SELECT run_id, bucket_name, w.source_schema, source_table, count(*) AS write_count,
    arg_max(row_count, line_no) AS row_count, arg_max(logged_at, line_no) AS written_at, job_name, run_state
FROM writes w LEFT JOIN job_runs USING (run_id)
GROUP BY ALL
