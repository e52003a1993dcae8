-- Every row of the feeds and lookups as JSON text, without its line number, and each feed row's key.
WITH numbered AS (
    SELECT 'county_cases' AS table_name, json_array(state, county, date) AS key, to_json(t) AS cells FROM county_cases t
    UNION ALL SELECT 'state_cases', json_array(state, date), to_json(t) FROM state_cases t
    UNION ALL SELECT 'tracking', json_array(state, date), to_json(t) FROM tracking t
    UNION ALL SELECT 'mobility', json_array(country_region, sub_region_1, sub_region_2, date), to_json(t)
              FROM mobility t
    UNION ALL SELECT 'lab_tests', json_array(state, date, overall_outcome), to_json(t) FROM lab_tests t
    UNION ALL SELECT 'case_death', json_array(state, submission_date), to_json(t) FROM case_death t
    UNION ALL SELECT 'hospital_history', json_array(state, date), to_json(t) FROM hospital_history t
    UNION ALL SELECT 'hospital_daily', json_array(downloaded_at, state), to_json(t) FROM hospital_daily t
    UNION ALL SELECT 'county_lookups', NULL, to_json(t) FROM county_lookups t
    UNION ALL SELECT 'state_lookups', NULL, to_json(t) FROM state_lookups t
)
SELECT table_name, key, regexp_replace(cells, '^\{"line_no":-?\d+', '') AS cells FROM numbered
