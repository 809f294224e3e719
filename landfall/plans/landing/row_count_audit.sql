SELECT 'customer' AS source_table, 'trade/customer/' AS path, count(*) AS row_count FROM customer
UNION ALL SELECT 'orders', 'trade/orders/', count(*) FROM orders
UNION ALL SELECT 'lineitem', 'trade/lineitem/', count(*) FROM lineitem
