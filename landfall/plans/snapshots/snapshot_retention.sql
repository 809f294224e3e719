WITH reads AS (
    SELECT db_name, read_at, count(*) AS row_count FROM account_reads GROUP BY ALL
), snapshots AS (
    SELECT db_name, CAST(read_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS snapshot_date,
        arg_max(row_count, read_at) AS row_count
    FROM reads GROUP BY ALL
), rated AS (
    SELECT *, row_number() OVER (PARTITION BY db_name ORDER BY snapshot_date DESC) <= 3
        OR snapshot_date = min(snapshot_date) OVER (PARTITION BY db_name, date_trunc('month', snapshot_date)) AS kept
    FROM snapshots
)
SELECT *, CASE WHEN kept THEN row_count ELSE 0 END AS rows_left FROM rated
