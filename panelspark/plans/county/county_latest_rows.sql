SELECT line_no, state, county, date, fips, cases, deaths, max(date) OVER () AS max_date,
       (max_date - date)::INTEGER AS days_behind, if(days_behind = 0, 'Yes', 'No') AS max_date_ind
FROM county_cases
QUALIFY rank() OVER (PARTITION BY state, county ORDER BY date DESC) = 1
