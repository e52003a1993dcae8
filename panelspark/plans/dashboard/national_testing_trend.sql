-- uses: tracking_trends
WITH days AS (
    SELECT date, count(*) AS n_states, coalesce(sum(positive_increase), 0)::BIGINT AS new_cases,
           coalesce(sum(death_increase), 0)::BIGINT AS new_deaths,
           coalesce(sum(total_test_results_increase), 0)::BIGINT AS new_tests,
           coalesce(sum(hospitalized_currently), 0)::BIGINT AS hospitalized
    FROM tracking_trends
    GROUP BY date
)
SELECT *, avg(new_cases) OVER week AS pos_7d_avg, avg(new_deaths) OVER week AS death_7d_avg,
       avg(new_tests) OVER week AS test_7d_avg, pos_7d_avg / nullif(test_7d_avg, 0) AS thiswk_pp
FROM days
WINDOW week AS (ORDER BY date ROWS 6 PRECEDING)
