WITH timed AS (
    SELECT p.db_name, posting_id, account_id, max(read_at) AS read_at
    FROM postings p
    LEFT JOIN (SELECT DISTINCT db_name, read_at FROM account_reads) r ON r.db_name = p.db_name AND read_at <= created_at
    GROUP BY ALL
)
SELECT t.*, a.account_id IS NOT NULL AS found, status, balance
FROM timed t
LEFT JOIN account_reads a ON a.db_name = t.db_name AND a.read_at = t.read_at AND a.account_id = t.account_id
