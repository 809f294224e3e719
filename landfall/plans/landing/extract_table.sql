SELECT p.* EXCLUDE (db_name), TIMESTAMPTZ '2024-01-02 10:00:00+00' AS _extraction_ts,
    source_name AS _source_schema, 'postings' AS _source_table
FROM postings p JOIN source_configs USING (db_name)
