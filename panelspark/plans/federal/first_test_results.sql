-- The first test result of each state, readable day and outcome.
-- uses: parse_feed_dates
SELECT state, d.date, overall_outcome AS outcome, new_results_reported AS results, total_results_reported AS total
FROM lab_tests t JOIN parse_feed_dates d ON feed = 'lab_tests' AND date_text = t.date
WHERE d.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, d.date, overall_outcome ORDER BY line_no) = 1
