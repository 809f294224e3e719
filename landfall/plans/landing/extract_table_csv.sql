SELECT account_id, parent_id,
    regexp_replace(holder, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS holder,
    regexp_replace(status, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS status,
    balance, opened_on,
    updated_at - to_microseconds((epoch_us(updated_at) % 1000 + 1000) % 1000) AS updated_at,
    TIMESTAMPTZ '2024-01-02 10:00:00+00' AS _extraction_ts, source_name AS _source_schema, 'accounts' AS _source_table
FROM accounts JOIN source_configs USING (db_name)
