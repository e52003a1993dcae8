-- uses: county_days
WITH counties AS (
    SELECT state, date, count(*) AS n, sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
    FROM county_days
    GROUP BY state, date
), states AS (
    FROM state_cases QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY line_no) = 1
)
SELECT state, date, coalesce(n, 0) AS n_counties, c.cases AS county_cases_sum, c.deaths AS county_deaths_sum,
       s.cases AS state_cases_total, s.deaths AS state_deaths_total,
       s.cases - c.cases AS cases_gap, s.deaths - c.deaths AS deaths_gap,
       CASE WHEN s.state IS NULL THEN 'counties_only' WHEN c.state IS NULL THEN 'state_only'
            WHEN cases_gap IS NULL THEN 'unknown' WHEN cases_gap = 0 THEN 'equal' ELSE 'differs' END AS status
FROM counties c FULL JOIN states s USING (state, date)
