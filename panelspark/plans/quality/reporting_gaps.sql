-- uses: county_days
SELECT state, county, lag(date) OVER (PARTITION BY state, county ORDER BY date) + 1 AS gap_start,
       date - 1 AS gap_end, (gap_end - gap_start + 1)::INTEGER AS n_days
FROM county_days
QUALIFY n_days >= 1
