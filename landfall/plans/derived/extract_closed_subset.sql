WITH RECURSIVE walks AS (
    SELECT db_name, account_id, parent_id, [account_id] AS visited FROM accounts WHERE status = 'frozen'
    UNION ALL
    SELECT a.db_name, a.account_id, a.parent_id, list_append(w.visited, a.account_id)
    FROM walks w JOIN accounts a ON a.db_name = w.db_name AND a.account_id = w.parent_id
    WHERE NOT list_contains(w.visited, a.account_id)
), subset AS (
    SELECT db_name, account_id, parent_id, CAST(min(len(visited)) - 1 AS INT) AS distance FROM walks GROUP BY ALL
)
SELECT subset.*, CASE WHEN distance = 0 THEN coalesce(posted, 0) ELSE 0 END AS posting_count
FROM subset
LEFT JOIN (SELECT db_name, account_id, count(*) AS posted FROM postings GROUP BY ALL) USING (db_name, account_id)
