WITH runs AS (
    SELECT run_id, source_host, started_at, coalesce(ended_at, started_at + INTERVAL 60 MINUTE) AS until
    FROM job_runs WHERE until > started_at
), loads AS (
    SELECT r.run_id, r.source_host, r.started_at, count(*) AS active
    FROM runs r
    JOIN runs other
        ON other.source_host = r.source_host AND other.started_at <= r.started_at AND r.started_at < other.until
    GROUP BY ALL
)
SELECT source_host, CAST(started_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS run_date, count(*) AS run_count,
    max(active) AS peak_runs, first(started_at ORDER BY active DESC, started_at) AS peak_at
FROM loads GROUP BY ALL
