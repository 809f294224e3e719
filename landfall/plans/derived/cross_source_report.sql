SELECT source_name AS _source_schema, CAST(created_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS created_date,
    status AS account_status, currency,
    count(*) AS posting_count, count(DISTINCT account_id) AS account_count, sum(amount) AS amount_sum
FROM postings JOIN source_configs USING (db_name) LEFT JOIN accounts USING (db_name, account_id)
GROUP BY ALL
