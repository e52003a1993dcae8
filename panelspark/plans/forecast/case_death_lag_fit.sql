-- uses: tracking_trends
WITH shifted AS (
    SELECT state_abb, lag_rows, lead(death_7d_avg, lag_rows) OVER (PARTITION BY state_abb, lag_rows ORDER BY date) AS y,
           CASE WHEN y IS NOT NULL THEN pos_7d_avg END AS x
    FROM (SELECT *, unnest([14, 21, 28]) AS lag_rows FROM tracking_trends)
)
SELECT state_abb, lag_rows, count(x) AS n_pairs,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
            THEN corr(y, x) END AS correlation
FROM shifted
GROUP BY state_abb, lag_rows
