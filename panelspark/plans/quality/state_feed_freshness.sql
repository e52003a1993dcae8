-- uses: first_case_reports, first_test_results, settled_days
WITH readings AS (
    SELECT 'case_death' AS feed, state, date, new_case AS value FROM first_case_reports
    UNION ALL SELECT 'hospital_history', state, date, currently_hospitalized FROM settled_days
    UNION ALL SELECT 'lab_tests', state, date, results FROM first_test_results WHERE outcome = 'Positive'
), states AS (
    SELECT feed, state, max(date) FILTER (value IS NOT NULL) AS last_date, arg_max(value, date) AS last_value
    FROM readings
    GROUP BY feed, state
)
SELECT *, (max(last_date) OVER (PARTITION BY feed) - last_date)::INTEGER AS days_behind FROM states
