-- uses: county_lookup_rows, whole_numbers
WITH wanted AS (
    SELECT state, county, code, unnest(['population', 'metro', 'density', 'election']) AS source,
           if(code IS NULL, 'no_code', 'not_listed') AS reason,
           count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
    FROM county_cases LEFT JOIN whole_numbers ON text = fips
    GROUP BY state, county, code
)
SELECT * FROM wanted ANTI JOIN county_lookup_rows USING (source, code)
