-- uses: first_case_reports, settled_days, testing_panel
SELECT state, date, new_case, new_death, new_tests_positive, new_tests, currently_hospitalized
FROM first_case_reports LEFT JOIN testing_panel USING (state, date) LEFT JOIN settled_days USING (state, date)
