-- The tables that are feeds, so that an empty one is reported too.
SELECT unnest(['county_cases', 'state_cases', 'tracking', 'mobility',
               'lab_tests', 'case_death', 'hospital_history', 'hospital_daily']) AS table_name
