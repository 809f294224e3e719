WITH dated AS (
    SELECT *, CAST(created_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS created_date,
        CASE WHEN created_date BETWEEN DATE '2023-12-29' AND DATE '2023-12-31'
            THEN TIMESTAMPTZ '2024-01-02 10:00:00+00' ELSE TIMESTAMPTZ '2023-12-30 10:00:00+00'
        END AS extraction_ts
    FROM postings
)
SELECT source_name AS source_schema, created_date, count(*) AS row_count, sum(amount) AS amount_sum, extraction_ts
FROM dated JOIN source_configs USING (db_name)
WHERE committed_at <= extraction_ts
GROUP BY ALL
