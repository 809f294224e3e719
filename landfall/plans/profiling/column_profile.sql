SELECT db_name, 'kind' AS column_name, count(*) AS row_count, count(*) - count(kind) AS null_count,
    count(DISTINCT kind) AS distinct_count, count(*) FILTER (WHERE trim(kind, ' ') = '') AS blank_count,
    CAST(max(length(kind)) AS INT) AS max_length
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'currency', count(*), count(*) - count(currency), count(DISTINCT currency),
    count(*) FILTER (WHERE trim(currency, ' ') = ''), CAST(max(length(currency)) AS INT)
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'details', count(*), count(*) - count(details), count(DISTINCT details),
    count(*) FILTER (WHERE trim(details, ' ') = ''), CAST(max(length(details)) AS INT)
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'posting_id', count(*), count(*) - count(posting_id), count(DISTINCT posting_id), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'account_id', count(*), count(*) - count(account_id), count(DISTINCT account_id), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'amount', count(*), count(*) - count(amount), count(DISTINCT amount), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'fx_rate', count(*), count(*) - count(fx_rate), count(DISTINCT fx_rate), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'settled', count(*), count(*) - count(settled), count(DISTINCT settled), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'created_at', count(*), count(*) - count(created_at), count(DISTINCT created_at), NULL, NULL
FROM postings GROUP BY db_name
UNION ALL
SELECT db_name, 'committed_at', count(*), count(*) - count(committed_at), count(DISTINCT committed_at), NULL, NULL
FROM postings GROUP BY db_name
