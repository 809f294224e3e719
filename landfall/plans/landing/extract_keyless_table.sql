SELECT account_id, written_at, author, urgency, body, attachment, 'memos' AS _source_table,
    TIMESTAMPTZ '2024-01-02 10:00:00+00' AS _extraction_ts, source_name AS _source_schema
FROM memos JOIN source_configs USING (db_name)
