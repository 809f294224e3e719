WITH after_first AS (
    SELECT db_name, posting_id, amount, created_at, TIMESTAMPTZ '2023-12-27 10:00:00+00' AS _extraction_ts,
        false AS recovered
    FROM postings WHERE committed_at <= TIMESTAMPTZ '2023-12-27 10:00:00+00'
), after_second AS (
    SELECT * FROM after_first
    UNION ALL
    SELECT db_name, posting_id, amount, created_at, TIMESTAMPTZ '2023-12-30 10:00:00+00',
        coalesce(created_at <= mark, false)
    FROM postings
    LEFT JOIN (SELECT db_name, max(created_at) AS mark FROM after_first GROUP BY db_name) USING (db_name)
    ANTI JOIN after_first USING (db_name, posting_id)
    WHERE committed_at <= TIMESTAMPTZ '2023-12-30 10:00:00+00'
        AND coalesce(created_at >= mark - INTERVAL 6 HOUR, true)
), after_third AS (
    SELECT * FROM after_second
    UNION ALL
    SELECT db_name, posting_id, amount, created_at, TIMESTAMPTZ '2024-01-02 10:00:00+00',
        coalesce(created_at <= mark, false)
    FROM postings
    LEFT JOIN (SELECT db_name, max(created_at) AS mark FROM after_second GROUP BY db_name) USING (db_name)
    ANTI JOIN after_second USING (db_name, posting_id)
    WHERE committed_at <= TIMESTAMPTZ '2024-01-02 10:00:00+00'
        AND coalesce(created_at >= mark - INTERVAL 6 HOUR, true)
)
SELECT source_name AS _source_schema, posting_id, amount, created_at, _extraction_ts, recovered
FROM after_third JOIN source_configs USING (db_name)
