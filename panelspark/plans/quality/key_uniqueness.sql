-- uses: feed_names, feed_rows
WITH keys AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT cells) AS versions FROM feed_rows GROUP BY table_name, key
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS n_rows, count(copies) AS n_keys,
       n_keys / nullif(n_rows, 0) AS key_share,
       count(*) FILTER (copies > 1) AS n_repeated_keys, count(*) FILTER (versions > 1) AS n_conflicting_keys
FROM feed_names LEFT JOIN keys USING (table_name)
GROUP BY table_name
