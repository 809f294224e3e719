WITH deciding AS (
    SELECT * FROM account_deltas
    QUALIFY row_number() OVER (PARTITION BY db_name, account_id ORDER BY change_id DESC) = 1
)
SELECT db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at, change_id AS last_change_id
FROM deciding WHERE op <> 'D'
UNION ALL
SELECT db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at, NULL
FROM accounts ANTI JOIN deciding USING (db_name, account_id)
