-- After any run, the mark is the greatest id that was visible to it.
WITH seen AS (
    SELECT p.*, min(run_at) AS run_at
    FROM postings p JOIN (VALUES
        (TIMESTAMPTZ '2023-12-27 10:00:00+00'),
        (TIMESTAMPTZ '2023-12-30 10:00:00+00'),
        (TIMESTAMPTZ '2024-01-02 10:00:00+00')
    ) runs(run_at) ON committed_at <= run_at
    GROUP BY ALL
), landed AS (
    SELECT * FROM seen s
    WHERE coalesce(posting_id > (
        SELECT max(posting_id) FROM seen earlier WHERE earlier.db_name = s.db_name AND earlier.run_at < s.run_at
    ), true)
)
SELECT l.* EXCLUDE (db_name, run_at), run_at AS _extraction_ts, source_name AS _source_schema,
    'postings' AS _source_table, CAST(dense_rank() OVER (PARTITION BY source_name ORDER BY run_at) AS INT) AS _batch
FROM landed l JOIN source_configs USING (db_name)
