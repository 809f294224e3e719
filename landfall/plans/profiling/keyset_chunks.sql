WITH numbered AS (
    SELECT db_name, posting_id, (row_number() OVER (PARTITION BY db_name ORDER BY posting_id) + 999) // 1000 AS chunk_no
    FROM postings
)
SELECT db_name, chunk_no, min(posting_id) AS first_id, max(posting_id) AS last_id, count(*) AS row_count,
    lead(min(posting_id)) OVER (PARTITION BY db_name ORDER BY chunk_no) AS next_id
FROM numbered GROUP BY db_name, chunk_no
