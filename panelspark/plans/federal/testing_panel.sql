-- uses: first_test_results
WITH wide AS (
    SELECT state, date,
           max(results) FILTER (outcome = 'Positive') AS new_tests_positive,
           max(results) FILTER (outcome = 'Negative') AS new_tests_negative,
           max(results) FILTER (outcome = 'Inconclusive') AS new_tests_inconclusive,
           max(total) FILTER (outcome = 'Positive') AS total_tests_positive,
           max(total) FILTER (outcome = 'Negative') AS total_tests_negative,
           max(total) FILTER (outcome = 'Inconclusive') AS total_tests_inconclusive,
           new_tests_negative + new_tests_positive AS new_tests
    FROM first_test_results
    GROUP BY state, date
)
SELECT *, CASE WHEN count(new_tests) OVER week = count(*) OVER week
               THEN avg(new_tests) OVER week END AS new_tests_7d_avg,
       CASE WHEN count(new_tests_positive) OVER week = count(*) OVER week
            THEN avg(new_tests_positive) OVER week END AS new_pos_tests_7d_avg,
       new_tests_positive / nullif(new_tests, 0) AS pct_pos,
       max(date) OVER (PARTITION BY state) AS last_report_date, max(date) OVER () AS test_date
FROM wide
WINDOW week AS (PARTITION BY state ORDER BY date ROWS 6 PRECEDING)
