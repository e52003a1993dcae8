SELECT line_no, row_number() OVER (ORDER BY state, fips NULLS LAST, county, date, line_no) AS sort_position,
       state, fips, county, date, cases, deaths
FROM county_cases
