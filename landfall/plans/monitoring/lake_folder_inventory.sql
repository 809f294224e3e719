WITH objects AS (
    SELECT *, split_part(object_key, '/', 1) AS source_schema, split_part(object_key, '/', 2) AS source_table,
        regexp_replace(object_key, '^[^/]+/[^/]+/', '') AS rest
    FROM lake_objects WHERE regexp_matches(object_key, '^[^/]+/[^/]+/')
), typed AS (
    SELECT *, nullif(regexp_extract(rest, '^[^_./][^/]*\.(parquet|csv)$', 1), '') AS file_format FROM objects
)
SELECT bucket_name, source_schema, source_table, count(file_format) AS data_files,
    CAST(sum(if(file_format IS NULL, 0, size_bytes)) AS BIGINT) AS data_bytes,
    count(file_format) FILTER (WHERE size_bytes < 8388608) AS small_files,
    CASE WHEN count(DISTINCT file_format) = 2 THEN 'mixed' ELSE min(file_format) END AS format,
    bool_or(rest = '_SUCCESS') AS has_success,
    CAST(sum(if(starts_with(rest, '_temporary/'), size_bytes, 0)) AS BIGINT) AS temporary_bytes
FROM typed GROUP BY bucket_name, source_schema, source_table
