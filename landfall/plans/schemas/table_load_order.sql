WITH RECURSIVE newest AS (
    SELECT * FROM db_columns QUALIFY captured_on = max(captured_on) OVER (PARTITION BY table_schema)
), tables AS (
    SELECT DISTINCT table_schema, table_name FROM newest
), links AS (
    SELECT DISTINCT n.table_schema, n.table_name, n.referenced_table AS parent
    FROM newest n JOIN tables t ON t.table_schema = n.table_schema AND t.table_name = n.referenced_table
    WHERE n.referenced_table <> n.table_name
), reaches AS (
    SELECT * FROM links
    UNION
    SELECT r.table_schema, r.table_name, l.parent
    FROM reaches r JOIN links l ON l.table_schema = r.table_schema AND l.table_name = r.parent
), behind_cycle AS (
    SELECT DISTINCT table_schema, table_name
    FROM reaches SEMI JOIN (SELECT * FROM reaches WHERE table_name = parent) USING (table_schema, parent)
), depths AS (
    SELECT table_schema, table_name, 0 AS depth FROM tables ANTI JOIN behind_cycle USING (table_schema, table_name)
    UNION
    SELECT l.table_schema, l.table_name, d.depth + 1
    FROM (SELECT * FROM links ANTI JOIN behind_cycle USING (table_schema, table_name)) l
    JOIN depths d ON d.table_schema = l.table_schema AND d.table_name = l.parent
)
SELECT table_schema, table_name, CAST(count(DISTINCT parent) AS INT) AS parent_count, max(depth) AS wave,
    max(depth) IS NULL AS blocked
FROM tables LEFT JOIN links USING (table_schema, table_name) LEFT JOIN depths USING (table_schema, table_name)
GROUP BY table_schema, table_name
