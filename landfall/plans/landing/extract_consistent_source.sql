WITH journal AS (
    SELECT DISTINCT * FROM source_journal WHERE committed_at <= TIMESTAMPTZ '2024-01-02 10:30:00+00'
), keyed AS (
    SELECT table_name, db_name, amount, op FROM (
        SELECT 'accounts' AS table_name, db_name, account_id AS id, balance AS amount, NULL AS log_no, 'I' AS op FROM accounts
        UNION ALL SELECT 'postings', db_name, posting_id, amount, NULL, 'I' FROM postings
        UNION ALL SELECT table_name, db_name, account_id, balance, log_no, op FROM journal WHERE table_name = 'accounts'
        UNION ALL SELECT table_name, db_name, posting_id, amount, log_no, op FROM journal WHERE table_name = 'postings'
    )
    QUALIFY row_number() OVER (PARTITION BY table_name, db_name, id ORDER BY log_no DESC NULLS LAST) = 1
), memo_steps AS (
    SELECT *, sum(step) OVER (PARTITION BY db_name, memo ORDER BY log_no NULLS FIRST) AS so_far FROM (
        SELECT db_name, (account_id, written_at, author, urgency, body, attachment, _source_table) AS memo,
            log_no, CASE WHEN op = 'D' THEN -1 ELSE 1 END AS step
        FROM (
            SELECT * FROM memos UNION ALL BY NAME
            SELECT * FROM journal WHERE table_name = 'memos' AND committed_at > TIMESTAMPTZ '2024-01-02 10:00:00+00'
        )
    )
), totals AS (
    SELECT table_name AS source_table, db_name, count(*) AS row_count, sum(amount) AS control_total
    FROM keyed WHERE op <> 'D' GROUP BY ALL
    UNION ALL
    SELECT 'memos', db_name, sum(copies)::BIGINT, NULL
    FROM (SELECT db_name, sum(step) - least(min(so_far), 0) AS copies FROM memo_steps GROUP BY db_name, memo) GROUP BY ALL
)
SELECT source_name AS source_schema, source_table, source_name || '/' || source_table || '/' AS path,
    coalesce(row_count, 0) AS row_count, control_total
FROM (SELECT source_name, db_name, unnest(['accounts', 'postings', 'memos']) AS source_table FROM source_configs)
LEFT JOIN totals USING (source_table, db_name)
