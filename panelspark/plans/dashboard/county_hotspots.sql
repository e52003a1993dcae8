-- uses: coded_county_days
WITH candidates AS (
    SELECT state, county, date, pop, avg(new_cases) OVER week AS pos_7d_avg,
           1000 * sum(new_cases) OVER week / (count(*) OVER week * pop) AS avg_per_1k
    FROM coded_county_days
    WINDOW week AS (PARTITION BY state, county ORDER BY date ROWS 6 PRECEDING)
    QUALIFY date = max(date) OVER () AND pop > 0 AND count(new_cases) OVER week = count(*) OVER week
)
SELECT *, row_number() OVER (PARTITION BY state ORDER BY avg_per_1k DESC, county)::INTEGER AS hotspot_rank
FROM candidates
QUALIFY hotspot_rank <= 10
