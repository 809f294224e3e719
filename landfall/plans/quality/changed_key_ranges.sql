WITH sides AS (
    SELECT *, 1 AS side FROM accounts
    UNION ALL BY NAME
    SELECT * EXCLUDE (read_at), -1 AS side FROM account_reads QUALIFY read_at = max(read_at) OVER (PARTITION BY db_name)
), paired AS (
    SELECT *, count(*) OVER (
        PARTITION BY db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at
    ) = 2 AS on_both_sides
    FROM sides
)
SELECT db_name, account_id >> 6 AS range_no, min(account_id) AS first_id, max(account_id) AS last_id,
    count(*) FILTER (WHERE side > 0) AS source_rows, count(*) FILTER (WHERE side < 0) AS landed_rows
FROM paired GROUP BY db_name, range_no HAVING NOT bool_and(on_both_sides)
