-- A space, which no word holds, is the end token. It is also the history of a text's first word.
WITH texts AS (
    SELECT doc_id,
        -- CRC-32 of the id's digits, bit by bit.
        xor(4294967295, list_reduce(
            list_transform(string_split(doc_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda crc, byte:
                list_reduce(range(8), lambda rest, _: xor(rest >> 1, (rest & 1) * 3988292384), xor(crc, byte)),
            4294967295
        )) % 10 = 0 AS held_out,
        list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ), ' ') AS tokens
    FROM documents
), tokens AS (
    SELECT doc_id, held_out, word, lag(word, 1, ' ') OVER in_text AS previous,
        CASE WHEN place > 1 THEN lag(word, 2, ' ') OVER in_text END AS earlier, (NOT held_out)::INT AS trains
    FROM (SELECT doc_id, held_out, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted AS (
    SELECT *,
        sum(trains) OVER (PARTITION BY word) AS n_word,
        sum(trains) OVER (PARTITION BY previous) AS n_short_history,
        sum(trains) OVER (PARTITION BY previous, word) AS n_pair,
        count(earlier) FILTER (NOT held_out) OVER (PARTITION BY earlier, previous) AS n_long_history,
        sum(trains) OVER (PARTITION BY earlier, previous, word) AS n_triple
    FROM tokens, (SELECT count(*) AS train_tokens, count(DISTINCT word) AS n_distinct FROM tokens WHERE NOT held_out)
), weighed AS (
    SELECT *,
        (n_word + 1e-1) / (train_tokens + 1e-1 * (n_distinct + 1)) AS unigram,
        unigram + 6e-1 * n_short_history / (n_short_history + 50) * (n_pair / greatest(n_short_history, 1) - unigram)
            AS bigram,
        bigram + 6e-1 * n_long_history / (n_long_history + 50) * (n_triple / greatest(n_long_history, 1) - bigram)
            AS trigram
    FROM counted
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (n_word > 0) AS n_known, train_tokens,
    sum(log10(unigram)) AS base_score, sum(log10(trigram)) AS score
FROM weighed GROUP BY ALL
