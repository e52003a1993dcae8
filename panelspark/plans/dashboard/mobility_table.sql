-- uses: state_attributes
WITH country AS (
    SELECT * EXCLUDE (sub_region_1, sub_region_2),
           coalesce(sub_region_1, 'All States') AS state, coalesce(sub_region_2, 'All Counties') AS county
    FROM mobility
    WHERE country_region = 'United States'
)
SELECT *, (SELECT min(state_abb) FROM state_attributes a WHERE a.state = country.state) AS state_abb FROM country
