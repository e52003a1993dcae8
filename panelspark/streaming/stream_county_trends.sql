-- uses: county_days
WITH averaged AS (
    SELECT state, county, date, new_cases,
           CASE WHEN count(new_cases) OVER week = count(*) OVER week THEN avg(new_cases) OVER week END AS pos_7d_avg
    FROM county_days
    WINDOW week AS (PARTITION BY state, county ORDER BY date ROWS 6 PRECEDING)
)
SELECT *, lag(pos_7d_avg, 7) OVER (PARTITION BY state, county ORDER BY date) AS lstwk_pos_7d_avg,
       (pos_7d_avg - lstwk_pos_7d_avg) / nullif(lstwk_pos_7d_avg, 0) AS pos_incr_week
FROM averaged
