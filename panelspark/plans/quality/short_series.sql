-- uses: county_days
SELECT state, county, count(*) AS n_dates, min(date) AS first_date, max(date) AS last_date,
       last(cases ORDER BY date) AS last_cases
FROM county_days
GROUP BY state, county
HAVING n_dates < 8
