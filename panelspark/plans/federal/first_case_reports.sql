-- The first federal case report of each state and readable day.
-- uses: parse_feed_dates
SELECT state, d.date, line_no, tot_cases, tot_death, new_case, new_death
FROM case_death JOIN parse_feed_dates d ON feed = 'case_death' AND date_text = submission_date
WHERE d.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, d.date ORDER BY line_no) = 1
