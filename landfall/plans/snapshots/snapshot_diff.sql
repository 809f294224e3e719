WITH reads AS (
    SELECT db_name, read_at, lag(read_at) OVER (PARTITION BY db_name ORDER BY read_at) AS previous_read_at
    FROM (SELECT DISTINCT db_name, read_at FROM account_reads)
    QUALIFY previous_read_at IS NOT NULL
), later AS (
    SELECT * FROM reads JOIN account_reads USING (db_name, read_at)
), earlier AS (
    SELECT r.*, a.* EXCLUDE (db_name, read_at)
    FROM reads r JOIN account_reads a ON a.db_name = r.db_name AND a.read_at = r.previous_read_at
), compared AS (
    SELECT db_name, read_at, account_id, coalesce(l.previous_read_at, e.previous_read_at) AS previous_read_at,
        CASE WHEN e.previous_read_at IS NULL THEN 'insert' WHEN l.previous_read_at IS NULL THEN 'delete' ELSE 'update'
        END AS change,
        concat_ws(',',
            CASE WHEN l.parent_id IS DISTINCT FROM e.parent_id THEN 'parent_id' END,
            CASE WHEN l.holder IS DISTINCT FROM e.holder THEN 'holder' END,
            CASE WHEN l.status IS DISTINCT FROM e.status THEN 'status' END,
            CASE WHEN l.balance IS DISTINCT FROM e.balance THEN 'balance' END,
            CASE WHEN l.opened_on IS DISTINCT FROM e.opened_on THEN 'opened_on' END,
            CASE WHEN l.updated_at IS DISTINCT FROM e.updated_at THEN 'updated_at' END
        ) AS differing
    FROM later l FULL JOIN earlier e USING (db_name, read_at, account_id)
)
SELECT * EXCLUDE (differing), CASE WHEN change = 'update' THEN differing END AS changed_columns
FROM compared WHERE change <> 'update' OR differing <> ''
