-- uses: whole_numbers
WITH populations AS (
    SELECT state AS fips, stname, value AS pop
    FROM county_lookups LEFT JOIN whole_numbers ON text = popestimate2019
    WHERE source = 'population' AND ctyname = stname
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY line_no) = 1
)
SELECT fips, date, stname, pop, cases, deaths,
       cases / nullif(pop, 0) * 1000 AS caseper1k, deaths / nullif(pop, 0) * 1000 AS deathper1k
FROM state_cases JOIN populations USING (fips)
QUALIFY row_number() OVER (PARTITION BY fips, date ORDER BY line_no) = 1
