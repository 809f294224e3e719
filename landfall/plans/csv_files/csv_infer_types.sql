WITH headers AS (
    SELECT file_path, min(line_no) AS header_no, string_split(lower(arg_min(line_text, line_no)), ',') AS names
    FROM csv_lines GROUP BY file_path
), split AS (
    SELECT file_path, line_no, names,
        regexp_extract_all(line_text || ',', '(?s)((?:"(?:[^"\\]|\\.)*"|[^,"]*)),', 1) AS raw,
        regexp_full_match(line_text || ',', '(?s)(?:(?:"(?:[^"\\]|\\.)*"|[^,"]*),)+')
            AND len(raw) = len(names) AS well_formed,
        [
            CASE WHEN field LIKE '"%' THEN regexp_replace(field[2:-2], '(?s)\\(.)', '\1', 'g')
            ELSE nullif(field, '') END
            FOR field IN raw
        ] AS fields
    FROM csv_lines JOIN headers USING (file_path)
    WHERE line_no > header_no
), cells AS (
    SELECT split_part(file_path, '/', 1) AS source, unnest(names) AS column_name, unnest(fields) AS value
    FROM split WHERE well_formed
), tested AS (
    SELECT *, regexp_full_match(value[:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND value[:10] >= '0001'
        AND TRY_CAST(value[:10] AS DATE) IS NOT NULL AS starts_with_date
    FROM cells WHERE value IS NOT NULL
), typed AS (
    SELECT source, column_name, count(*) AS value_count, CASE
        WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)')) THEN 'integer'
        WHEN bool_and(regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?')) THEN 'decimal'
        WHEN bool_and(value IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(starts_with_date AND length(value) = 10) THEN 'date'
        WHEN bool_and(
            starts_with_date AND regexp_full_match(value[11:], 'T([01][0-9]|2[0-3])(:[0-5][0-9]){2}\.[0-9]{3}Z')
        ) THEN 'timestamp'
    END AS inferred_type
    FROM tested GROUP BY source, column_name
), nulls AS (
    SELECT source, column_name, count(*) AS null_count FROM cells WHERE value IS NULL GROUP BY ALL
)
SELECT source, column_name, coalesce(value_count, 0) AS value_count, coalesce(null_count, 0) AS null_count,
    coalesce(inferred_type, 'string') AS inferred_type
FROM (SELECT DISTINCT split_part(file_path, '/', 1) AS source, unnest(names) AS column_name FROM headers)
LEFT JOIN typed USING (source, column_name)
LEFT JOIN nulls USING (source, column_name)
