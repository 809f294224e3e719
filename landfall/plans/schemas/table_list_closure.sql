WITH RECURSIVE newest AS (
    SELECT * FROM db_columns QUALIFY captured_on = max(captured_on) OVER (PARTITION BY table_schema)
), tables AS (
    SELECT DISTINCT table_schema, table_name, true AS in_capture FROM newest
), links AS (
    SELECT *, count(*) OVER (PARTITION BY table_schema) AS longest_walk
    FROM (SELECT DISTINCT table_schema, table_name, referenced_table FROM newest WHERE referenced_table IS NOT NULL)
), latest_runs AS (
    SELECT * FROM job_runs QUALIFY row_number() OVER (PARTITION BY job_name ORDER BY started_at DESC, run_id DESC) = 1
), listed AS (
    SELECT job_name, source_db AS table_schema,
        regexp_replace(entry, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS table_name
    FROM (SELECT *, unnest(string_split(tables_to_extract, ',')) AS entry FROM latest_runs)
), reached AS (
    SELECT *, 0 AS distance FROM listed WHERE table_name <> ''
    UNION
    SELECT job_name, table_schema, referenced_table, distance + 1
    FROM reached JOIN links USING (table_schema, table_name)
    WHERE distance < longest_walk
)
SELECT job_name, table_name, min(distance) AS distance, count(in_capture) > 0 AS in_capture
FROM reached LEFT JOIN tables USING (table_schema, table_name)
GROUP BY job_name, table_name
