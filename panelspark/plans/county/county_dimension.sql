-- uses: county_lookup_rows
SELECT printf('%05d', p.code) AS fips, p.sumlev, p.stname, p.ctyname, p.pop, m.cbsaname, m.msaname, d.pop_density
FROM county_lookup_rows p
LEFT JOIN county_lookup_rows m ON m.source = 'metro' AND m.code = p.code
LEFT JOIN county_lookup_rows d ON d.source = 'density' AND d.code = p.code
WHERE p.source = 'population' AND p.code IS NOT NULL
