-- uses: coded_county_days, whole_numbers
WITH visits AS (
    SELECT code, date, avg(workplaces_change) AS x
    FROM mobility JOIN whole_numbers ON text = census_fips_code
    WHERE country_region = 'United States' AND workplaces_change IS NOT NULL
    GROUP BY code, date
), cases AS (
    SELECT code, date, sum(new_cases) AS y FROM coded_county_days WHERE new_cases IS NOT NULL GROUP BY code, date
)
SELECT printf('%05d', v.code) AS fips, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation
FROM visits v JOIN cases c ON c.code = v.code AND c.date = v.date + 14
GROUP BY v.code
