-- uses: state_days
WITH weekly AS (
    SELECT * EXCLUDE (positive), positive_increase / nullif(total_test_results_increase, 0) AS pct_positive,
           CASE WHEN count(positive_increase) OVER week = 7
                THEN sum(positive_increase) OVER week END::BIGINT AS totalpos_7d,
           CASE WHEN count(total_test_results_increase) OVER week = 7
                THEN sum(total_test_results_increase) OVER week END::BIGINT AS totaltests_7d,
           CASE WHEN count(death_increase) OVER week = 7 THEN avg(death_increase) OVER week END AS death_7d_avg,
           totalpos_7d / 7 AS pos_7d_avg, totaltests_7d / 7 AS test_7d_avg,
           totalpos_7d / nullif(totaltests_7d, 0) AS pct_pos_7d
    FROM state_days
    WINDOW week AS (PARTITION BY state_abb ORDER BY date ROWS 6 PRECEDING)
), compared AS (
    SELECT *, lag(pos_7d_avg, 7) OVER series AS lstwk_pos_7d_avg, lag(test_7d_avg, 7) OVER series AS lstwk_test_7d_avg,
           lag(death_7d_avg, 7) OVER series AS lstwk_death_7d_avg,
           lag(hospitalized_currently, 7) OVER series AS lstwk_hosp,
           hospitalized_currently - lag(hospitalized_currently) OVER series AS change_hosp,
           (pos_7d_avg - lstwk_pos_7d_avg) / nullif(lstwk_pos_7d_avg, 0) AS pos_incr_week,
           (test_7d_avg - lstwk_test_7d_avg) / nullif(lstwk_test_7d_avg, 0) AS tests_incr_week,
           (death_7d_avg - lstwk_death_7d_avg) / nullif(lstwk_death_7d_avg, 0) AS deaths_incr_week,
           max(pos_7d_avg) OVER state AS max_pos, max(death_7d_avg) OVER state AS max_deaths
    FROM weekly
    WINDOW series AS (PARTITION BY state_abb ORDER BY date), state AS (PARTITION BY state_abb)
)
SELECT *, max(date) FILTER (pos_7d_avg = max_pos) OVER state AS max_pos_date,
       (date - max_pos_date)::INTEGER AS days_since_peak_pos,
       (pos_7d_avg - max_pos) / nullif(max_pos, 0) AS perc_decline_fr_pos_peak,
       max(date) FILTER (death_7d_avg = max_deaths) OVER state AS max_death_date,
       (date - max_death_date)::INTEGER AS days_since_peak_death,
       (death_7d_avg - max_deaths) / nullif(max_deaths, 0) AS perc_decline_fr_death_peak
FROM compared
WINDOW state AS (PARTITION BY state_abb)
