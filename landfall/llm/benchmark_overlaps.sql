WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (
        SELECT is_item, id, least(len(words), 10) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, size, array_to_string(ahead, ' ') AS phrase
    FROM ahead WHERE is_item AND len(ahead) = size
), hits AS (
    SELECT doc_id, place, item_id, size
    FROM (
        SELECT id AS doc_id, place, sizes.size, array_to_string(ahead[:sizes.size], ' ') AS phrase
        FROM ahead, (SELECT DISTINCT size FROM windows) sizes WHERE NOT is_item
    ) JOIN windows USING (size, phrase)
), items AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids FROM hits GROUP BY ALL
), hit_words AS (
    SELECT doc_id, count(DISTINCT place) AS hit FROM (SELECT doc_id, unnest(range(place, place + size)) AS place FROM hits)
    GROUP BY ALL
)
SELECT doc_id, n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hit IS NOT NULL AS contaminated
FROM (SELECT id AS doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hit_words USING (doc_id) LEFT JOIN items USING (doc_id)
