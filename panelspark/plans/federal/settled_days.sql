-- The first settled hospital report of each state and readable day.
-- uses: parse_feed_dates
SELECT d.date, inpatient_beds_used_covid AS currently_hospitalized,
       h.* EXCLUDE (line_no, date, inpatient_beds_used_covid)
FROM hospital_history h JOIN parse_feed_dates d ON feed = 'hospital_history' AND date_text = h.date
WHERE d.date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, d.date ORDER BY line_no) = 1
