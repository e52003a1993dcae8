-- uses: state_days
WITH corrected AS (
    SELECT * REPLACE (
        if(state_abb = 'MN' AND date = '2020-07-31' OR state_abb = 'NC' AND date = '2020-08-12',
           0, total_test_results_increase) AS total_test_results_increase)
    FROM state_days
), averaged AS (
    SELECT *, positive_cases_viral - lag(positive_cases_viral) OVER series AS positive_cases_viral_increase,
           CASE WHEN count(positive_increase) OVER week = count(*) OVER week
                THEN avg(positive_increase) OVER week END AS pos_7d_avg,
           CASE WHEN count(death_increase) OVER week = count(*) OVER week
                THEN avg(death_increase) OVER week END AS death_7d_avg,
           CASE WHEN count(total_test_results_increase) OVER week = count(*) OVER week
                THEN avg(total_test_results_increase) OVER week END AS test_7d_avg
    FROM corrected
    WINDOW series AS (PARTITION BY state_abb ORDER BY date),
           week AS (PARTITION BY state_abb ORDER BY date ROWS 6 PRECEDING)
), compared AS (
    SELECT *, lag(pos_7d_avg, 7) OVER series AS lstwk_pos_7d_avg,
           lag(death_7d_avg, 7) OVER series AS lstwk_death_7d_avg,
           lag(test_7d_avg, 7) OVER series AS lstwk_test_7d_avg,
           (pos_7d_avg - lstwk_pos_7d_avg) / nullif(lstwk_pos_7d_avg, 0) AS pos_incr_week,
           (death_7d_avg - lstwk_death_7d_avg) / nullif(lstwk_death_7d_avg, 0) AS deaths_incr_week,
           (test_7d_avg - lstwk_test_7d_avg) / nullif(lstwk_test_7d_avg, 0) AS tests_incr_week
    FROM averaged
    WINDOW series AS (PARTITION BY state_abb ORDER BY date)
)
SELECT *, first_value(pos_incr_week) OVER (PARTITION BY state_abb ORDER BY date DESC) AS latest_pos_incr
FROM compared
