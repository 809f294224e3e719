SELECT *, 'trade' AS _source_schema, 'part' AS _source_table FROM part
