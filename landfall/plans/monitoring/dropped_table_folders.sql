WITH objects AS (
    SELECT *, split_part(object_key, '/', 1) AS source_schema, split_part(object_key, '/', 2) AS source_table,
        regexp_replace(object_key, '^[^/]+/[^/]+/', '') AS rest
    FROM lake_objects WHERE regexp_matches(object_key, '^[^/]+/[^/]+/')
), folders AS (
    SELECT bucket_name, source_schema, source_table, count(*) AS object_count,
        CAST(sum(size_bytes) AS BIGINT) AS total_bytes, max(modified_at) AS last_modified_at
    FROM objects GROUP BY ALL
), latest_runs AS (
    SELECT target_bucket AS bucket_name, source_schema, source_db FROM job_runs
    QUALIFY row_number() OVER (PARTITION BY target_bucket, source_schema ORDER BY started_at DESC, run_id DESC) = 1
), captures AS (
    SELECT table_schema AS source_db, max(captured_on) AS newest_on FROM db_columns GROUP BY ALL
), sightings AS (
    SELECT table_schema AS source_db, table_name AS source_table, max(captured_on) AS last_seen_on
    FROM db_columns GROUP BY ALL
)
SELECT bucket_name, source_schema, source_table, source_db, object_count, total_bytes, last_modified_at, last_seen_on
FROM folders
JOIN latest_runs USING (bucket_name, source_schema)
JOIN captures USING (source_db)
LEFT JOIN sightings USING (source_db, source_table)
WHERE last_seen_on IS DISTINCT FROM newest_on
