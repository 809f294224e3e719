WITH landed AS (
    SELECT * FROM account_reads QUALIFY read_at = max(read_at) OVER (PARTITION BY db_name)
), matched AS (
    SELECT coalesce(a.db_name, l.db_name) AS db_name, a.db_name IS NOT NULL AS in_source,
        l.db_name IS NOT NULL AS in_landing, coalesce(a.balance, 0) - coalesce(l.balance, 0) AS gap,
        a.parent_id IS DISTINCT FROM l.parent_id
        OR a.holder IS DISTINCT FROM l.holder
        OR a.status IS DISTINCT FROM l.status
        OR a.balance IS DISTINCT FROM l.balance
        OR a.opened_on IS DISTINCT FROM l.opened_on
        OR a.updated_at IS DISTINCT FROM l.updated_at AS differs
    FROM accounts a FULL JOIN landed l ON l.db_name = a.db_name AND l.account_id = a.account_id
)
SELECT db_name,
    count(*) FILTER (WHERE in_source) AS source_rows,
    count(*) FILTER (WHERE in_landing) AS landed_rows,
    count(*) FILTER (WHERE in_source AND in_landing AND NOT differs) AS same_rows,
    count(*) FILTER (WHERE in_source AND in_landing AND differs) AS changed_rows,
    count(*) FILTER (WHERE NOT in_landing) AS missing_rows,
    count(*) FILTER (WHERE NOT in_source) AS extra_rows,
    sum(gap) AS balance_gap
FROM matched GROUP BY db_name
