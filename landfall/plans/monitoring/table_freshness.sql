WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
), spaced AS (
    SELECT *, row_number() OVER in_time AS place, epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER in_time AS gap
    FROM writes
    WINDOW in_time AS (PARTITION BY bucket_name, source_schema, source_table ORDER BY logged_at, run_id, line_no)
), aged AS (
    SELECT bucket_name, source_schema, source_table, max(logged_at) AS written_at,
        arg_max(row_count, place) AS row_count,
        ((SELECT epoch_us(max(logged_at)) FROM run_log) - epoch_us(max(logged_at))) // 1000000 AS age_seconds,
        max(gap) // 1000000 AS longest_gap_seconds
    FROM spaced GROUP BY bucket_name, source_schema, source_table
)
SELECT *, age_seconds > 90000 AS stale FROM aged
