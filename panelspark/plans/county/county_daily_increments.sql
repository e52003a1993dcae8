-- uses: county_days
SELECT state, county, date, cases, cases_prior, new_cases, deaths, deaths_prior, new_deaths FROM county_days
