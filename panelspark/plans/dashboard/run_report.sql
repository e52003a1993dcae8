-- uses: county_enrich, county_table, state_table, federal_daily_run, recent_hospital_totals, whole_numbers
SELECT *, n_distinct / nullif(n_rows, 0) AS distinct_share FROM (
    SELECT 'metro_lookup' AS item, count(*) AS n_rows, count(DISTINCT (code, cbsaname, msaname)) AS n_distinct
    FROM county_lookups LEFT JOIN whole_numbers ON text = fipscounty WHERE source = 'metro'
    UNION ALL SELECT 'vote_lookup', count(*), count(DISTINCT (code, votes_dem, votes_gop))
    FROM county_lookups LEFT JOIN whole_numbers ON text = combined_fips WHERE source = 'election'
    UNION ALL SELECT 'county_keys', count(*), count(DISTINCT (stname, ctyname, date)) FROM county_enrich
    UNION ALL SELECT 'state_feed', count(*), count(DISTINCT (date, state, fips, cases, deaths)) FROM state_cases
    UNION ALL SELECT 'state_population', count(*), count(DISTINCT (fips, date, cases, deaths, stname, popestimate2019))
    FROM state_cases s JOIN county_lookups p ON p.source = 'population' AND p.state = s.fips AND p.ctyname = p.stname
    UNION ALL SELECT 'case_death_keys', count(*), count(DISTINCT (state, submission_date)) FROM case_death
    UNION ALL SELECT 'county_table', count(*), count(DISTINCT whole_row) FROM county_table whole_row
    UNION ALL SELECT 'state_table', count(*), count(DISTINCT whole_row) FROM state_table whole_row
)
UNION ALL BY NAME SELECT 'hospital_total' AS item, date, currently_hospitalized FROM recent_hospital_totals
UNION ALL BY NAME SELECT 'last_' || feed AS item, last_date AS date FROM federal_daily_run
