WITH sizes AS (
    SELECT 'region' AS table_name, 2 AS own_columns, count(*) AS row_count FROM region
    UNION ALL SELECT 'nation', 3, count(*) FROM nation
    UNION ALL SELECT 'customer', 5, count(*) FROM customer
    UNION ALL SELECT 'supplier', 4, count(*) FROM supplier
    UNION ALL SELECT 'part', 6, count(*) FROM part
    UNION ALL SELECT 'orders', 6, count(*) FROM orders
    UNION ALL SELECT 'lineitem', 11, count(*) FROM lineitem
)
SELECT 'trade' AS source_schema, table_name AS source_table, 'trade/' || table_name || '/' AS path,
    own_columns + 3 AS column_count, row_count
FROM db_tables JOIN sizes USING (table_name)
WHERE table_schema = 'trade_db' AND table_type = 'BASE TABLE'
