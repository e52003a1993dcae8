-- uses: state_attributes, state_cases_per_capita, state_days
SELECT state_abb, date, state, fips, stname, max(pop) OVER (PARTITION BY state_abb) AS pop,
       cases, deaths, caseper1k, deathper1k
FROM state_days
JOIN state_attributes USING (state_abb)
LEFT JOIN state_cases_per_capita USING (fips, date)
