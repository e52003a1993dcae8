-- Each place and day with its code and the population of that code.
-- uses: county_days, county_lookup_rows, whole_numbers
SELECT d.*, n.code, p.pop
FROM county_days d
LEFT JOIN whole_numbers n ON n.text = d.fips
LEFT JOIN county_lookup_rows p ON p.source = 'population' AND p.code = n.code
