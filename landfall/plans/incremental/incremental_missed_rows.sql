WITH timed AS (
    SELECT db_name, posting_id, amount, committed_at,
        (date_trunc('day', (committed_at AT TIME ZONE 'UTC') - INTERVAL 10 HOUR - INTERVAL 1 MICROSECOND)
            + INTERVAL 34 HOUR) AT TIME ZONE 'UTC' AS first_run
    FROM postings
), marked AS (
    SELECT *, (
        SELECT max(posting_id) FROM timed earlier WHERE earlier.db_name = t.db_name AND earlier.first_run < t.first_run
    ) AS mark
    FROM timed t
)
SELECT * FROM marked WHERE posting_id < mark
