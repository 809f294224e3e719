WITH cells AS (
    SELECT db_name, 'posting_id' AS split_column, CAST(posting_id AS HUGEINT) AS value FROM postings
    UNION ALL SELECT db_name, 'account_id', account_id FROM postings
), placed AS (
    SELECT db_name, split_column,
        coalesce((value - min(value) OVER w) // ((max(value) OVER w - min(value) OVER w) // 8 + 1), 0) AS own_range
    FROM cells WINDOW w AS (PARTITION BY db_name, split_column)
)
SELECT db_name, split_column, CAST(number AS INT) AS range_no, count(*) FILTER (WHERE own_range = number) AS row_count,
    row_count / count(*) AS share
FROM (SELECT *, unnest(range(8)) AS number FROM placed)
GROUP BY db_name, split_column, number
