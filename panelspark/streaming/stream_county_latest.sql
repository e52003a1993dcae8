SELECT state, county, date, line_no, fips, cases, deaths,
       count(*) OVER place AS n_reports, min(date) OVER place AS first_date
FROM county_cases
WINDOW place AS (PARTITION BY state, county)
QUALIFY row_number() OVER (PARTITION BY state, county ORDER BY date DESC, line_no) = 1
