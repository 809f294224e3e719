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
), picked AS (
    SELECT file_path, line_no, well_formed,
        fields[list_position(names, 'payout_id')] AS payout_id,
        fields[list_position(names, 'payee')] AS payee,
        fields[list_position(names, 'amount')] AS amount,
        fields[list_position(names, 'paid_on')] AS paid_on,
        fields[list_position(names, 'settled')] AS settled
    FROM split
), rated AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN NOT regexp_full_match(payout_id, '[0-9]{1,18}')
            OR NOT regexp_full_match(amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
            OR NOT (regexp_full_match(paid_on, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND paid_on >= '0001')
            OR (paid_on IS NOT NULL AND TRY_CAST(paid_on AS DATE) IS NULL)
            OR settled NOT IN ('true', 'false') THEN 'bad_value'
        ELSE 'ok'
    END AS status
    FROM picked
)
SELECT file_path, line_no, status,
    CASE WHEN status = 'ok' THEN TRY_CAST(payout_id AS BIGINT) END AS payout_id,
    CASE WHEN status = 'ok' THEN payee END AS payee,
    CASE WHEN status = 'ok' THEN TRY_CAST(amount AS DECIMAL(14, 2)) END AS amount,
    CASE WHEN status = 'ok' THEN TRY_CAST(paid_on AS DATE) END AS paid_on,
    CASE WHEN status = 'ok' THEN settled = 'true' END AS settled
FROM rated
