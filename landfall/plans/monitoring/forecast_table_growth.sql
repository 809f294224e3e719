WITH writes AS (
    SELECT DISTINCT run_id, line_no, logged_at, split_part(message, '/', 3) AS bucket_name,
        split_part(message, '/', 4) AS source_schema, split_part(message, '/', 5) AS source_table,
        TRY_CAST(regexp_extract(message, '\(([0-9]+) rows\)$', 1) AS BIGINT) AS row_count
    FROM run_log
    WHERE regexp_full_match(message, ' *Written to s3://[^/]+/[^/]+/[^/]+/  \([0-9]{1,18} rows\)')
), points AS (
    SELECT bucket_name, source_schema, source_table, CAST(row_count AS HUGEINT) AS y,
        CAST(logged_at AT TIME ZONE 'Etc/GMT+5' AS DATE) - DATE '2024-01-02' AS x
    FROM writes
    QUALIFY row_number() OVER (
        PARTITION BY bucket_name, source_schema, source_table, x ORDER BY logged_at DESC, run_id DESC, line_no DESC
    ) = 1
), fitted AS (
    SELECT bucket_name, source_schema, source_table, count(*) AS point_count,
        (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x)) AS slope,
        avg(y) + slope * (30 - avg(x)) AS forecast
    FROM points GROUP BY bucket_name, source_schema, source_table HAVING count(*) >= 3
)
SELECT bucket_name, source_schema, source_table, point_count,
    CASE WHEN abs(slope) < 0.000001 THEN 0 ELSE slope END AS rows_per_day,
    CASE WHEN forecast < 0.000001 THEN 0 ELSE forecast END AS forecast_rows
FROM fitted
