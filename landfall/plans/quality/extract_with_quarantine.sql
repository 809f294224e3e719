SELECT source_name AS source_schema,
    CASE
        WHEN account_id IS NULL THEN 'no_account'
        WHEN amount IS NULL THEN 'no_amount'
        WHEN created_at IS NULL THEN 'no_time'
        WHEN currency IS NULL OR NOT regexp_full_match(currency, '[A-Z]{3}') THEN 'bad_currency'
        ELSE 'landed'
    END AS outcome,
    count(*) AS row_count, sum(amount) AS amount_sum
FROM postings JOIN source_configs USING (db_name)
GROUP BY ALL
