-- uses: feed_names, feed_rows
SELECT table_name, count(cells) AS n_rows, count(DISTINCT cells) AS n_distinct,
       n_distinct / nullif(n_rows, 0) AS distinct_share
FROM (FROM feed_names UNION ALL VALUES ('county_lookups'), ('state_lookups')) LEFT JOIN feed_rows USING (table_name)
GROUP BY table_name
