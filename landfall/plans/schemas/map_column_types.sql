WITH newest AS (
    SELECT * FROM db_columns QUALIFY captured_on = max(captured_on) OVER (PARTITION BY table_schema)
), parsed AS (
    SELECT *, lower(column_type) AS declared, regexp_extract(declared, '^[a-z]*') AS base,
        contains(declared, 'unsigned') AS is_unsigned,
        TRY_CAST(regexp_extract(declared, '^decimal\(([0-9]{1,2}),([0-9]{1,2})\)', 1) AS INT) AS p,
        TRY_CAST(regexp_extract(declared, '^decimal\(([0-9]{1,2}),([0-9]{1,2})\)', 2) AS INT) AS s
    FROM newest
)
SELECT table_schema, table_name, column_name,
    CASE
        WHEN base = 'tinyint' THEN if(is_unsigned, 'smallint', 'tinyint')
        WHEN base = 'smallint' THEN if(is_unsigned, 'int', 'smallint')
        WHEN base = 'mediumint' THEN 'int'
        WHEN base = 'int' THEN if(is_unsigned, 'bigint', 'int')
        WHEN base = 'bigint' THEN if(is_unsigned, 'decimal(20,0)', 'bigint')
        WHEN base IN ('float', 'double', 'date') THEN base
        WHEN base IN ('datetime', 'timestamp', 'time') THEN 'timestamp'
        WHEN base IN ('char', 'varchar', 'enum', 'json') OR base LIKE '%text' THEN 'string'
        WHEN declared = 'bit(1)' THEN 'boolean'
        WHEN base = 'bit' OR base LIKE '%blob' OR base LIKE '%binary' THEN 'binary'
        WHEN p > 38 THEN 'decimal(38,' || greatest(s - (p - 38), 0) || ')'
        WHEN p <= 38 THEN 'decimal(' || p || ',' || s || ')'
    END AS landed_type,
    CASE WHEN landed_type IS NULL THEN 'unknown' WHEN p > 38 THEN 'lossy' ELSE 'ok' END AS verdict
FROM parsed
