-- uses: state_days, tracking_trends
WITH weekly AS (
    SELECT state_abb, date, d.positive_increase / nullif(d.total_test_results_increase, 0) AS pct_positive,
           7 * pos_7d_avg AS totalpos_7d, 7 * test_7d_avg AS totaltests_7d,
           totalpos_7d / nullif(totaltests_7d, 0) AS thiswk_pp
    FROM state_days d JOIN tracking_trends USING (state_abb, date)
), compared AS (
    SELECT *, lag(thiswk_pp, 7) OVER (PARTITION BY state_abb ORDER BY date) AS lstwk_pp,
           pct_positive - lstwk_pp AS pp_incr_week
    FROM weekly
)
SELECT *, first_value(pp_incr_week) OVER (PARTITION BY state_abb ORDER BY date DESC) AS latest_pp_incr
FROM compared
