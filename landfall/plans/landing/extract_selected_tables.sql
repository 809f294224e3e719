WITH listed AS (
    SELECT 1 AS position, 'orders' AS source_table, count(*) AS row_count FROM orders
    UNION ALL SELECT 2, 'events', count(*) FROM events
    UNION ALL SELECT 3, 'customer', count(*) FROM customer
)
SELECT position, 'trade' AS source_schema, source_table, 'trade/' || source_table || '/' AS path,
    'parquet' AS format, row_count
FROM listed
