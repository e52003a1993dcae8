-- uses: case_death_panel, hospital_panel, states_by_code, testing_panel
WITH merged AS (
    SELECT * REPLACE (max(test_date) OVER () AS test_date), max(date) OVER () AS hosp_date
    FROM case_death_panel LEFT JOIN testing_panel USING (state, date) LEFT JOIN hospital_panel USING (state, date)
), filled AS (
    SELECT * REPLACE (
        if(new_tests IS NULL AND date <= test_date, 0, new_tests) AS new_tests,
        if(new_tests_positive IS NULL AND date <= test_date, 0, new_tests_positive) AS new_tests_positive)
    FROM merged
)
SELECT f.* REPLACE (
           CASE WHEN count(new_tests) OVER week = count(*) OVER week
                THEN avg(new_tests) OVER week END AS new_tests_7d_avg,
           CASE WHEN count(new_tests_positive) OVER week = count(*) OVER week
                THEN avg(new_tests_positive) OVER week END AS new_pos_tests_7d_avg,
           if(new_tests = 0, 0, new_tests_positive / new_tests) AS pct_pos),
       state_name, region, population, if(date = hosp_date, 'Yes', 'No') AS max_date_ind,
       coalesce(currently_hospitalized, arg_max(currently_hospitalized, date) OVER whole) AS last_hosp,
       coalesce(new_case_7d_avg, arg_max(new_case_7d_avg, date) OVER whole) AS last_case_7d,
       coalesce(new_death_7d_avg, arg_max(new_death_7d_avg, date) OVER whole) AS last_death_7d, hex_x, hex_y
FROM filled f LEFT JOIN states_by_code ON state_code = state
WINDOW week AS (PARTITION BY state ORDER BY date ROWS 6 PRECEDING), whole AS (PARTITION BY state)
