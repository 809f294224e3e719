SELECT account_id, parent_id, holder, status, balance, opened_on, updated_at,
    read_at AS _extraction_ts, source_name AS _source_schema, 'accounts' AS _source_table
FROM account_reads JOIN source_configs USING (db_name)
QUALIFY read_at = max(read_at) OVER (PARTITION BY db_name)
