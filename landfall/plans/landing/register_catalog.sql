WITH named AS (
    SELECT source_name, db_name,
        'lake_dev_' || lower(regexp_replace(source_name, '[^A-Za-z0-9]', '_', 'g')) AS database_name
    FROM source_configs
    QUALIFY count(*) OVER (PARTITION BY database_name) = 1
), row_counts AS (
    SELECT 'accounts' AS table_name, db_name, count(*) AS row_count FROM accounts GROUP BY db_name
    UNION ALL SELECT 'postings', db_name, count(*) FROM postings GROUP BY db_name
    UNION ALL SELECT 'memos', db_name, count(*) FROM memos GROUP BY db_name
)
SELECT database_name, t.table_name, source_name AS source_schema,
    CASE t.table_name WHEN 'accounts' THEN 10 WHEN 'postings' THEN 13 ELSE 9 END AS column_count,
    coalesce(row_count, 0) AS row_count
FROM named n
JOIN db_tables t ON t.table_schema = n.db_name
LEFT JOIN row_counts c ON c.db_name = n.db_name AND c.table_name = t.table_name
WHERE table_type = 'BASE TABLE' AND t.table_name IN ('accounts', 'postings', 'memos')
