WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
), recent AS (
    SELECT *, list_sort(list(row_count) OVER (
        PARTITION BY bucket_name, source_schema, source_table ORDER BY logged_at, run_id, line_no
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )) AS past
    FROM writes
), rated AS (
    SELECT *, past[(len(past) + 1) // 2] + past[len(past) // 2 + 1] AS twice_median FROM recent WHERE len(past) >= 3
)
SELECT run_id, line_no, bucket_name, source_schema, source_table, row_count, twice_median / 2 AS baseline,
    CASE WHEN row_count > twice_median THEN 'jump' ELSE 'drop' END AS direction
FROM rated WHERE 4 * row_count < twice_median OR row_count > twice_median
