WITH sources AS (
    SELECT source_name, db_name, row_number() OVER (ORDER BY source_name) AS slot, count(*) OVER () AS slots
    FROM source_configs
), numbered AS (
    SELECT source_name AS _source_schema, account_id, parent_id, holder, balance,
        (row_number() OVER (PARTITION BY source_name ORDER BY account_id) - 1) * slots + slot AS global_id
    FROM accounts JOIN sources USING (db_name)
)
SELECT n.*, parent.global_id AS parent_global_id, count(*) OVER (PARTITION BY n.account_id) AS id_sources
FROM numbered n
LEFT JOIN numbered parent ON parent._source_schema = n._source_schema AND parent.account_id = n.parent_id
