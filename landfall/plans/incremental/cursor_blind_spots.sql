WITH reads AS (
    SELECT db_name, read_at, lag(read_at) OVER (PARTITION BY db_name ORDER BY read_at) AS previous_read_at
    FROM (SELECT DISTINCT db_name, read_at FROM account_reads)
    QUALIFY previous_read_at IS NOT NULL
), later AS (
    SELECT * FROM reads JOIN account_reads USING (db_name, read_at)
), earlier AS (
    SELECT r.*, a.* EXCLUDE (db_name, read_at)
    FROM reads r JOIN account_reads a ON a.db_name = r.db_name AND a.read_at = r.previous_read_at
), marks AS (
    SELECT db_name, read_at, max(updated_at) AS mark FROM earlier GROUP BY ALL
), compared AS (
    SELECT db_name, read_at, l.updated_at, l.previous_read_at IS NULL AS deleted,
        e.previous_read_at IS NULL
        OR l.parent_id IS DISTINCT FROM e.parent_id
        OR l.holder IS DISTINCT FROM e.holder
        OR l.status IS DISTINCT FROM e.status
        OR l.balance IS DISTINCT FROM e.balance
        OR l.opened_on IS DISTINCT FROM e.opened_on
        OR l.updated_at IS DISTINCT FROM e.updated_at AS changed
    FROM later l FULL JOIN earlier e USING (db_name, read_at, account_id)
), rated AS (
    SELECT *, updated_at IS NOT NULL AND (mark IS NULL OR updated_at > mark) AS past_mark
    FROM compared JOIN marks USING (db_name, read_at)
)
SELECT db_name, read_at, mark,
    count(*) FILTER (WHERE changed AND past_mark) AS caught_rows,
    count(*) FILTER (WHERE changed AND NOT past_mark AND NOT deleted) AS missed_rows,
    count(*) FILTER (WHERE deleted) AS deleted_rows
FROM rated GROUP BY ALL
