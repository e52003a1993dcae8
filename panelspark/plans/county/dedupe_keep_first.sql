WITH counts AS (
    SELECT min(line_no) AS line_no, count(*) AS n_reports, count(DISTINCT (fips, cases, deaths)) AS n_versions
    FROM county_cases
    GROUP BY state, county, date
)
SELECT state, county, date, line_no, fips, cases, deaths, n_reports, n_versions
FROM county_cases JOIN counts USING (line_no)
