SELECT 'trade' AS _source_schema, 'orders' AS _source_table, o_orderstatus, count(*) AS order_count,
    sum(o_totalprice) FILTER (WHERE isfinite(o_totalprice)) AS revenue
FROM orders GROUP BY o_orderstatus
