WITH RECURSIVE reads AS (
    SELECT db_name, read_at, count(*) AS row_count, row_number() OVER (PARTITION BY db_name ORDER BY read_at) AS place
    FROM account_reads GROUP BY db_name, read_at
), decided AS (
    SELECT *, CAST(NULL AS BIGINT) AS baseline_count, true AS published, read_at AS serving_read_at,
        row_count AS serving_count
    FROM reads WHERE place = 1
    UNION ALL
    SELECT r.*, d.serving_count, 2 * r.row_count >= d.serving_count,
        CASE WHEN 2 * r.row_count >= d.serving_count THEN r.read_at ELSE d.serving_read_at END,
        CASE WHEN 2 * r.row_count >= d.serving_count THEN r.row_count ELSE d.serving_count END
    FROM decided d JOIN reads r ON r.db_name = d.db_name AND r.place = d.place + 1
)
SELECT db_name, read_at, row_count, baseline_count, published, serving_read_at FROM decided
