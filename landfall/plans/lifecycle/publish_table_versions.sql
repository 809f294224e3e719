WITH versions AS (
    SELECT source_name AS source_schema, read_at, count(*) AS row_count,
        row_number() OVER (PARTITION BY source_name ORDER BY read_at)::INT AS version_no,
        make_timestamp(epoch_us(read_at))::DATE <> DATE '2023-12-31' AS published
    FROM account_reads JOIN source_configs USING (db_name)
    GROUP BY source_name, read_at
)
SELECT source_schema, version_no, read_at, row_count,
    max(read_at) FILTER (published) OVER so_far AS served_at,
    coalesce(arg_max(row_count, version_no) FILTER (published) OVER so_far, 0) AS served_rows,
    CASE WHEN published AND count(*) FILTER (published) OVER from_now_on <= 2 THEN row_count ELSE 0 END AS rows_left
FROM versions
WINDOW so_far AS (PARTITION BY source_schema ORDER BY version_no),
    from_now_on AS (PARTITION BY source_schema ORDER BY version_no DESC)
