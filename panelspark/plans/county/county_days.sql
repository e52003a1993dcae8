-- The first report of each place and day, with its daily counts.
WITH firsts AS (
    FROM county_cases QUALIFY row_number() OVER (PARTITION BY state, county, date ORDER BY line_no) = 1
)
SELECT *, lag(cases) OVER series AS cases_prior, coalesce(cases - cases_prior, cases) AS new_cases,
       lag(deaths) OVER series AS deaths_prior, coalesce(deaths - deaths_prior, deaths) AS new_deaths
FROM firsts
WINDOW series AS (PARTITION BY state, county ORDER BY date)
