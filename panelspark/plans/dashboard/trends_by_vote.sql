-- uses: coded_county_days, county_lookup_rows
WITH camps AS (
    SELECT coalesce(e.result2016, 'Unknown') AS result2016, date, count(*) AS n_counties, sum(d.pop)::BIGINT AS pop,
           coalesce(sum(new_cases), 0)::BIGINT AS new_cases, coalesce(sum(new_deaths), 0)::BIGINT AS new_deaths
    FROM coded_county_days d LEFT JOIN county_lookup_rows e ON e.source = 'election' AND e.code = d.code
    WHERE d.pop > 0
    GROUP BY ALL
)
SELECT *, new_cases / pop * 1000 AS new_cases_per_1k, new_deaths / pop * 1000 AS new_deaths_per_1k FROM camps
