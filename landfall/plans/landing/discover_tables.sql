SELECT source_name AS source_schema, table_name
FROM source_configs JOIN db_tables ON table_schema = db_name
WHERE table_type = 'BASE TABLE'
