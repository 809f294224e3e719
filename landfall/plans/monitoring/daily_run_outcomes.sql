WITH runs AS (
    SELECT *, CAST(started_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS run_date,
        row_number() OVER (PARTITION BY job_name, run_date ORDER BY started_at, run_id) AS attempt
    FROM job_runs
), expected AS (
    SELECT job_name, run_date
    FROM (SELECT job_name, min(run_date) AS first_date FROM runs GROUP BY job_name)
    JOIN (SELECT DISTINCT run_date FROM runs) ON run_date >= first_date
)
SELECT job_name, run_date, count(run_id) AS run_count, count(retry_of) AS retry_count,
    CASE
        WHEN count(run_id) = 0 THEN 'missed'
        WHEN bool_or(run_state = 'SUCCEEDED' AND attempt = 1) THEN 'succeeded'
        WHEN bool_or(run_state = 'SUCCEEDED') THEN 'recovered'
        WHEN bool_or(run_state = 'RUNNING') THEN 'running'
        ELSE 'failed'
    END AS outcome,
    min(ended_at) FILTER (WHERE run_state = 'SUCCEEDED') AS ready_at
FROM expected LEFT JOIN runs USING (job_name, run_date)
GROUP BY job_name, run_date
