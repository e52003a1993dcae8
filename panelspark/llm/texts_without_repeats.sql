WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, md5_number(string_agg(word, ' ') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS content
    FROM words QUALIFY place + 34 <= n_words
), repeats AS (
    SELECT doc_id, place, true AS starts_repeat FROM windows QUALIFY count(*) OVER (PARTITION BY content) > 1
), kept AS (
    SELECT doc_id, place, word FROM words LEFT JOIN repeats USING (doc_id, place)
    QUALIFY count(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) = 0
), rests AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM texts LEFT JOIN rests USING (doc_id)
