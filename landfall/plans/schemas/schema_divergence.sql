WITH newest AS (
    SELECT * FROM db_columns QUALIFY captured_on = max(captured_on) OVER (PARTITION BY table_schema)
), votes AS (
    SELECT table_schema, table_name, column_name, coalesce(column_type, 'absent') AS found_type
    FROM (SELECT DISTINCT table_schema, table_name FROM newest)
    JOIN (SELECT DISTINCT table_name, column_name FROM newest) USING (table_name)
    LEFT JOIN newest USING (table_schema, table_name, column_name)
), tallies AS (
    SELECT table_name, column_name, found_type AS usual_type, count(*) AS usual_count FROM votes GROUP BY ALL
), usual AS (
    SELECT *, CAST(sum(usual_count) OVER (PARTITION BY table_name, column_name) AS BIGINT) AS database_count
    FROM tallies
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY usual_count DESC, usual_type) = 1
)
SELECT * FROM votes JOIN usual USING (table_name, column_name) WHERE found_type <> usual_type
