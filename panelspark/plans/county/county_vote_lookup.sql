-- uses: county_lookup_rows
SELECT printf('%05d', code) AS fips, votes_dem, votes_gop, result2016
FROM county_lookup_rows
WHERE source = 'election' AND code IS NOT NULL
