-- uses: state_cases_per_capita, tracking_trends
SELECT state_abb, date, death / nullif(positive, 0) AS mortality_rate, deaths,
       pos_7d_avg * deaths / nullif(lag(positive, 14) OVER series, 0) AS deaths_proj_2wks,
       lead(death_7d_avg, 14) OVER series AS deaths_in_14days, lead(death_7d_avg, 21) OVER series AS deaths_in_21days,
       lead(death_7d_avg, 28) OVER series AS deaths_in_28days
FROM tracking_trends LEFT JOIN state_cases_per_capita USING (fips, date)
WINDOW series AS (PARTITION BY state_abb ORDER BY date)
