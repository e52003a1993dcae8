-- The first row of each lookup file and code, the missing code included.
-- uses: whole_numbers
SELECT l.*, c.code, p.value AS pop,
       CASE WHEN regexp_full_match(population, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
             AND regexp_full_match(area_in_square_miles_total_area, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
            THEN try_cast(population AS DOUBLE) / nullif(try_cast(area_in_square_miles_total_area AS DOUBLE), 0)
       END AS pop_density,
       CASE WHEN votes_dem > votes_gop THEN 'Blue' WHEN votes_dem <= votes_gop THEN 'Red' END AS result2016
FROM county_lookups l
LEFT JOIN whole_numbers c ON c.text = CASE source
    WHEN 'population' THEN state || county WHEN 'metro' THEN fipscounty
    WHEN 'density' THEN target_geo_id2 WHEN 'election' THEN combined_fips END
LEFT JOIN whole_numbers p ON p.text = popestimate2019
QUALIFY row_number() OVER (PARTITION BY source, c.code ORDER BY line_no) = 1
