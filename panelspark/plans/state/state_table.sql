-- uses: tracking_trends, tracking_positivity, tracking_hospital_change, state_feed_merge, state_peaks
-- uses: state_date_anchors, state_hospital_coverage, state_death_outlook, state_attributes, state_case_rank
-- uses: states_by_code
SELECT t.*, p.* EXCLUDE (state_abb, date), h.* EXCLUDE (state_abb, date), m.* EXCLUDE (state_abb, date, fips),
       k.* EXCLUDE (state_abb, date, pos_7d_avg, death_7d_avg), d.* EXCLUDE (state_abb, date),
       c.* EXCLUDE (state_abb, date), o.* EXCLUDE (state_abb, date, deaths), a.* EXCLUDE (state_abb, state),
       state_code, cases_rank
FROM tracking_trends t
JOIN tracking_positivity p USING (state_abb, date)
JOIN tracking_hospital_change h USING (state_abb, date)
JOIN state_feed_merge m USING (state_abb, date)
JOIN state_peaks k USING (state_abb, date)
JOIN state_date_anchors d USING (state_abb, date)
JOIN state_hospital_coverage c USING (state_abb, date)
JOIN state_death_outlook o USING (state_abb, date)
JOIN state_attributes a USING (state_abb)
JOIN state_case_rank USING (state_abb)
LEFT JOIN states_by_code ON state_code = t.state_abb
