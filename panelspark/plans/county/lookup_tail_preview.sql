-- uses: whole_numbers
SELECT line_no, sumlev, state, county, stname, ctyname, popestimate2019, code AS fips
FROM county_lookups LEFT JOIN whole_numbers ON text = state || county
WHERE source = 'population'
ORDER BY line_no DESC
LIMIT 5
