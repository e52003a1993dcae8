-- uses: county_lookup_rows, whole_numbers
SELECT c.line_no AS line_no_x, n.code, c.date, c.state, c.county AS county_x, c.cases,
       d.line_no AS line_no_y, d.geographic_area_2 AS county_y, d.population
FROM county_cases c
LEFT JOIN whole_numbers n ON n.text = c.fips
LEFT JOIN county_lookup_rows d ON d.source = 'density' AND d.code IS NOT DISTINCT FROM n.code
