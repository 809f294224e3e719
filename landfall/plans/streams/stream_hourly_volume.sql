WITH delayed AS (
    SELECT *, epoch_us(committed_at) - epoch_us(created_at) AS micros,
        micros // 1000000 - CAST(micros % 1000000 < 0 AS INT) AS delay
    FROM postings WHERE created_at IS NOT NULL
)
SELECT db_name, date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start,
    count(*) AS row_count, sum(amount) AS amount_sum, count(*) FILTER (WHERE delay > 3600) AS late_count,
    max(delay) AS max_delay_seconds
FROM delayed GROUP BY ALL
