-- uses: whole_numbers
WITH listings AS (
    SELECT source AS lookup, printf('%05d', code) AS key, line_no,
           CASE source WHEN 'population' THEN json_array(sumlev, stname, ctyname, popestimate2019)
                       WHEN 'metro' THEN json_array(cbsaname, msaname)
                       WHEN 'density' THEN json_array(population, area_in_square_miles_total_area)
                       WHEN 'election' THEN json_array(votes_dem, votes_gop) END AS content
    FROM county_lookups
    JOIN whole_numbers ON code IS NOT NULL AND text = CASE source
        WHEN 'population' THEN state || county WHEN 'metro' THEN fipscounty
        WHEN 'density' THEN target_geo_id2 WHEN 'election' THEN combined_fips END
    UNION ALL
    SELECT 'states', state_code, line_no, regexp_replace(to_json(s), '^\{"line_no":-?\d+,', '{') FROM state_lookups s
)
SELECT lookup, key, count(*) AS n_rows, count(DISTINCT content) AS n_versions, min(line_no) AS line_used
FROM listings
GROUP BY lookup, key
HAVING n_versions > 1
