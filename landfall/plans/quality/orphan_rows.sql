WITH links AS (
    SELECT 'postings' AS child_table, db_name, account_id FROM postings
    UNION ALL SELECT 'memos', db_name, account_id FROM memos
    UNION ALL SELECT 'accounts', db_name, parent_id FROM accounts
)
SELECT child_table, db_name, account_id AS missing_id, count(*) AS row_count
FROM links ANTI JOIN accounts USING (db_name, account_id)
WHERE account_id IS NOT NULL
GROUP BY ALL
