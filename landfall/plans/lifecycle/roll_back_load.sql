WITH loads AS (
    SELECT db_name, list(DISTINCT read_at ORDER BY read_at DESC) AS times,
        CASE
            WHEN max(read_at) < TIMESTAMPTZ '2024-01-01 10:00:00+00' THEN 'untouched'
            WHEN count(DISTINCT read_at) = 1 THEN 'no_previous'
            ELSE 'restored'
        END AS outcome
    FROM account_reads GROUP BY db_name
)
SELECT account_id, parent_id, holder, status, balance, opened_on, updated_at,
    read_at AS _extraction_ts, source_name AS _source_schema, 'accounts' AS _source_table, outcome
FROM account_reads JOIN source_configs USING (db_name) JOIN loads USING (db_name)
WHERE read_at = times[CASE WHEN outcome = 'restored' THEN 2 ELSE 1 END]
