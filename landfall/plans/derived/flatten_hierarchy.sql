-- Walking down from the tops reaches every account that is not on or below a ring.
WITH RECURSIVE reached AS (
    SELECT a.db_name, a.account_id, CASE WHEN a.parent_id IS NULL THEN 'rooted' ELSE 'dangling' END AS state,
        a.account_id AS root_id, 0 AS depth
    FROM accounts a ANTI JOIN accounts parent ON parent.db_name = a.db_name AND parent.account_id = a.parent_id
    UNION ALL
    SELECT a.db_name, a.account_id, r.state, r.root_id, r.depth + 1
    FROM reached r JOIN accounts a ON a.db_name = r.db_name AND a.parent_id = r.account_id
)
SELECT db_name, account_id, coalesce(state, 'cycle') AS state, root_id, depth
FROM accounts LEFT JOIN reached USING (db_name, account_id)
