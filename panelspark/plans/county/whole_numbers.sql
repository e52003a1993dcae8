-- Every code and population text in the tables that is a whole number, with its value.
WITH texts AS (
    SELECT fips AS text FROM county_cases
    UNION SELECT census_fips_code FROM mobility
    UNION SELECT unnest([state || county, fipscounty, target_geo_id2, combined_fips, popestimate2019])
          FROM county_lookups
), numbers AS (
    SELECT text, try_cast(trim(text) AS DECIMAL(38, 18)) AS number
    FROM texts
    WHERE regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
)
SELECT text, try_cast(number AS BIGINT) AS value, CASE WHEN value >= 0 THEN value END AS code
FROM numbers
WHERE number = floor(number)
