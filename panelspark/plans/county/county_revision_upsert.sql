WITH newest AS (
    FROM county_cases QUALIFY row_number() OVER (PARTITION BY state, county, date ORDER BY line_no DESC) = 1
)
SELECT state, county, date, line_no, fips, cases, deaths,
       coalesce(cases - lag(cases) OVER series, cases) AS new_cases,
       coalesce(deaths - lag(deaths) OVER series, deaths) AS new_deaths
FROM newest
WINDOW series AS (PARTITION BY state, county ORDER BY date)
