WITH RECURSIVE newest AS (
    SELECT * FROM db_columns QUALIFY captured_on = max(captured_on) OVER (PARTITION BY table_schema)
), tables AS (
    SELECT DISTINCT table_schema, table_name FROM newest
), links AS (
    SELECT DISTINCT n.table_schema, n.table_name, n.referenced_table AS parent
    FROM newest n JOIN tables t ON t.table_schema = n.table_schema AND t.table_name = n.referenced_table
    WHERE n.referenced_table <> n.table_name
), neighbours AS (
    SELECT table_schema, table_name, parent AS other FROM links
    UNION ALL SELECT table_schema, parent, table_name FROM links
), connected AS (
    SELECT table_schema, table_name, table_name AS other FROM tables
    UNION
    SELECT c.table_schema, c.table_name, n.other
    FROM connected c JOIN neighbours n ON n.table_schema = c.table_schema AND n.table_name = c.other
)
SELECT table_schema, table_name, min(other) AS group_name, CAST(count(*) AS INT) AS group_size
FROM connected GROUP BY ALL
