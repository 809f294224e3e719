WITH reads AS (
    SELECT *, row_number() OVER in_time AS place, lead(read_at) OVER in_time AS next_read_at
    FROM (SELECT DISTINCT db_name, read_at FROM account_reads)
    WINDOW in_time AS (PARTITION BY db_name ORDER BY read_at)
), islands AS (
    SELECT *, place - row_number() OVER (
        PARTITION BY db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at ORDER BY place
    ) AS island
    FROM account_reads JOIN reads USING (db_name, read_at)
), versions AS (
    SELECT db_name, account_id, parent_id, holder, status, balance, opened_on, updated_at, island,
        min(read_at) AS valid_from, max(place) AS place
    FROM islands GROUP BY ALL
)
SELECT db_name, account_id,
    CAST(row_number() OVER (PARTITION BY db_name, account_id ORDER BY valid_from) AS INT) AS version_no,
    parent_id, holder, status, balance, opened_on, updated_at, valid_from, next_read_at AS valid_to
FROM versions JOIN reads USING (db_name, place)
