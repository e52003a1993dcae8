-- uses: first_test_results
SELECT state, date_trunc('week', date)::DATE AS week_start, count(DISTINCT date) AS n_days,
       coalesce(sum(results) FILTER (outcome = 'Positive'), 0)::BIGINT AS positives,
       coalesce(sum(results), 0)::BIGINT AS tests, positives / nullif(tests, 0) AS positivity
FROM first_test_results
WHERE outcome IN ('Positive', 'Negative')
GROUP BY state, week_start
