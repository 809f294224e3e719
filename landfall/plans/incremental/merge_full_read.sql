WITH landed AS (
    SELECT * FROM account_reads QUALIFY read_at = max(read_at) OVER (PARTITION BY db_name)
)
SELECT db_name, account_id, a.parent_id, a.holder, a.status, a.balance, a.opened_on, a.updated_at,
    CASE WHEN read_at IS NULL
        OR a.parent_id IS DISTINCT FROM l.parent_id
        OR a.holder IS DISTINCT FROM l.holder
        OR a.status IS DISTINCT FROM l.status
        OR a.balance IS DISTINCT FROM l.balance
        OR a.opened_on IS DISTINCT FROM l.opened_on
        OR a.updated_at IS DISTINCT FROM l.updated_at
    THEN TIMESTAMPTZ '2024-01-02 10:00:00+00' ELSE read_at END AS _extraction_ts,
    false AS is_deleted
FROM accounts a LEFT JOIN landed l USING (db_name, account_id)
UNION ALL
SELECT db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at,
    TIMESTAMPTZ '2024-01-02 10:00:00+00', true
FROM landed ANTI JOIN accounts USING (db_name, account_id)
