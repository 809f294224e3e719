WITH runs AS (
    SELECT source_name AS _source_schema, CAST(read_at AT TIME ZONE 'Etc/GMT+5' AS DATE) AS _extraction_date,
        count(*) AS row_count, sum(balance) AS balance_sum, read_at AS _extraction_ts
    FROM account_reads JOIN source_configs USING (db_name)
    GROUP BY ALL
)
SELECT * FROM runs QUALIFY _extraction_ts = max(_extraction_ts) OVER (PARTITION BY _source_schema, _extraction_date)
