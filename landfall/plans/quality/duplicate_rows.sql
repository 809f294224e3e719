SELECT *, count(*) AS copies FROM memos GROUP BY ALL HAVING count(*) > 1
