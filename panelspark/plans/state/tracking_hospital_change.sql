-- uses: state_days
WITH changes AS (
    SELECT state_abb, date, hospitalized_currently AS patients,
           CASE WHEN count(patients) OVER week = count(*) OVER week THEN avg(patients) OVER week END AS hosp_7d_avg,
           patients - lag(patients) OVER series AS change_hosp,
           in_icu_cumulative - lag(in_icu_cumulative) OVER series AS change_icu,
           lag(patients, 7) OVER series AS lag7_hosp,
           if(patients IS NULL OR lag7_hosp IS NULL OR patients = 0 AND lag7_hosp = 0,
              0, (patients - lag7_hosp) / nullif(lag7_hosp, 0)) AS growth
    FROM state_days
    WINDOW series AS (PARTITION BY state_abb ORDER BY date),
           week AS (PARTITION BY state_abb ORDER BY date ROWS 6 PRECEDING)
)
SELECT * EXCLUDE (patients, growth),
       first_value(growth) OVER (PARTITION BY state_abb ORDER BY date DESC) AS hosp_incr_week
FROM changes
