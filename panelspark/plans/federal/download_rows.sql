-- Every downloaded hospital row with the day that it describes, null if that can't be read.
-- uses: parse_feed_dates
SELECT d.date + 4 AS date, inpatient_beds_used_covid AS currently_hospitalized, h.* EXCLUDE (inpatient_beds_used_covid)
FROM hospital_daily h LEFT JOIN parse_feed_dates d ON feed = 'hospital_daily' AND date_text = reporting_cutoff_start
