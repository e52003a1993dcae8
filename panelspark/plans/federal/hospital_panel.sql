-- uses: provisional_rows, settled_days
WITH days AS (
    SELECT *, previous_day_admission_adult_covid_confirmed + previous_day_admission_adult_covid_suspected
            + previous_day_admission_pediatric_covid_confirmed + previous_day_admission_pediatric_covid_suspected
              AS new_admit
    FROM settled_days
    UNION ALL BY NAME
    SELECT * EXCLUDE (line_no, snapshot_date), 'Yes' AS provisional
    FROM provisional_rows
    QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY snapshot_date, line_no) = 1
)
SELECT *, currently_hospitalized - lag(currently_hospitalized) OVER (PARTITION BY state ORDER BY date) AS hosp_change
FROM days
