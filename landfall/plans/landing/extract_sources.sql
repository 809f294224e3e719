WITH entries AS (
    SELECT source_name, db_name, unnest(parts) AS entry, generate_subscripts(parts, 1) AS mention
    FROM (SELECT *, string_split(array_to_string(table_list, ','), ',') AS parts FROM source_configs)
), stripped AS (
    SELECT *, regexp_replace(entry, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g') AS table_name
    FROM entries
), listed AS (
    SELECT source_name, db_name, table_name, min(mention) AS mention
    FROM stripped WHERE table_name <> '' GROUP BY ALL
), wanted AS (
    SELECT * FROM listed
    UNION ALL
    SELECT source_name, db_name, table_name, 0
    FROM source_configs JOIN db_tables ON table_schema = db_name
    WHERE table_type = 'BASE TABLE' AND source_name NOT IN (SELECT source_name FROM listed)
), ordered AS (
    SELECT w.*,
        row_number() OVER (PARTITION BY source_name ORDER BY mention, w.table_name) AS position,
        t.table_name IS NOT NULL AND w.table_name IN ('accounts', 'postings', 'memos') AS readable
    FROM wanted w LEFT JOIN db_tables t ON t.table_schema = w.db_name AND t.table_name = w.table_name
), outcomes AS (
    SELECT *,
        CASE sign(position - min(position) FILTER (WHERE NOT readable) OVER (PARTITION BY source_name))
            WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'landed'
        END AS status
    FROM ordered
), row_counts AS (
    SELECT 'accounts' AS table_name, db_name, count(*) AS row_count FROM accounts GROUP BY db_name
    UNION ALL SELECT 'postings', db_name, count(*) FROM postings GROUP BY db_name
    UNION ALL SELECT 'memos', db_name, count(*) FROM memos GROUP BY db_name
)
SELECT source_name AS source_schema, table_name AS source_table, CAST(position AS INT) AS position, status,
    CASE WHEN status = 'landed' THEN source_name || '/' || table_name || '/' END AS path,
    CASE WHEN status = 'landed' THEN coalesce(row_count, 0) END AS row_count
FROM outcomes LEFT JOIN row_counts USING (table_name, db_name)
