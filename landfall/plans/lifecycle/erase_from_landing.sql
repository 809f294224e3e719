WITH landed AS (
    SELECT 'accounts' AS source_table, db_name, account_id FROM accounts
    UNION ALL SELECT 'postings', db_name, account_id FROM postings
    UNION ALL SELECT 'memos', db_name, account_id FROM memos
    UNION ALL SELECT 'account_reads', db_name, account_id FROM account_reads
), totals AS (
    SELECT source_table, db_name, count(chosen) AS erased_rows, count(DISTINCT chosen) AS erased_accounts,
        count(*) - count(chosen) AS rows_left
    FROM landed
    LEFT JOIN (SELECT db_name, account_id, account_id AS chosen FROM accounts WHERE status = 'closed')
        USING (db_name, account_id)
    GROUP BY ALL
)
SELECT source_name AS source_schema, source_table, coalesce(erased_rows, 0) AS erased_rows,
    coalesce(erased_accounts, 0) AS erased_accounts, coalesce(rows_left, 0) AS rows_left
FROM (
    SELECT source_name, db_name, unnest(['accounts', 'postings', 'memos', 'account_reads']) AS source_table
    FROM source_configs
) LEFT JOIN totals USING (source_table, db_name)
