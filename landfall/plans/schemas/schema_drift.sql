WITH captures AS (
    SELECT *, lag(captured_on) OVER (PARTITION BY table_schema ORDER BY captured_on) AS previous_on
    FROM (SELECT DISTINCT table_schema, captured_on FROM db_columns)
    QUALIFY previous_on IS NOT NULL
), later AS (
    SELECT * FROM captures JOIN db_columns USING (table_schema, captured_on)
), earlier AS (
    SELECT c.*, table_name, column_name, column_type, is_nullable
    FROM captures c JOIN db_columns d ON d.table_schema = c.table_schema AND d.captured_on = c.previous_on
), compared AS (
    SELECT table_schema, captured_on, table_name, column_name,
        CASE
            WHEN e.column_type IS NULL THEN 'added'
            WHEN l.column_type IS NULL THEN 'dropped'
            WHEN l.column_type <> e.column_type OR l.is_nullable <> e.is_nullable THEN 'altered'
        END AS change,
        e.column_type AS old_type, l.column_type AS new_type,
        e.is_nullable AS old_nullable, l.is_nullable AS new_nullable
    FROM later l FULL JOIN earlier e USING (table_schema, captured_on, table_name, column_name)
)
SELECT *, count(old_type) OVER same_table = 0 OR count(new_type) OVER same_table = 0 AS whole_table
FROM compared
WINDOW same_table AS (PARTITION BY table_schema, captured_on, table_name)
QUALIFY change IS NOT NULL
