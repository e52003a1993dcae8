-- uses: state_days
WITH flags AS (
    SELECT state_abb, date, (hospitalized_currently > 0)::INTEGER AS hosp_flag_date,
           if(date = max(date) OVER (), hosp_flag_date, 0) AS today_hosp_flag,
           if(date = max(date) OVER () - 30, hosp_flag_date, 0) AS month_hosp_flag
    FROM state_days
)
SELECT *, CASE WHEN NOT bool_or(today_hosp_flag IS NULL OR month_hosp_flag IS NULL) OVER state
               THEN sum(today_hosp_flag + month_hosp_flag) OVER state END::INTEGER AS hosp_include
FROM flags
WINDOW state AS (PARTITION BY state_abb)
