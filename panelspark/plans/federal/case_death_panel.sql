-- uses: first_case_reports
WITH smoothed AS (
    SELECT * EXCLUDE (line_no),
           CASE WHEN count(new_case) OVER week = count(*) OVER week THEN avg(new_case) OVER week END AS new_case_7d_avg,
           CASE WHEN count(new_death) OVER week = count(*) OVER week
                THEN avg(new_death) OVER week END AS new_death_7d_avg,
           count(*) OVER (PARTITION BY date) AS n_states
    FROM first_case_reports
    WINDOW week AS (PARTITION BY state ORDER BY date ROWS 6 PRECEDING)
)
SELECT *, max(date) OVER () AS case_death_date FROM smoothed WHERE n_states >= 5
