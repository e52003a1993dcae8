-- uses: county_lookup_rows, whole_numbers
SELECT c.line_no, c.date, printf('%05d', n.code) AS fips,
       coalesce(p.stname, c.state) AS stname, coalesce(p.ctyname, c.county) AS ctyname, p.pop, c.cases, c.deaths,
       c.cases / nullif(p.pop, 0) * 1000 AS caseper1k, c.deaths / nullif(p.pop, 0) * 1000 AS deathper1k,
       if(coalesce(p.ctyname, c.county) = 'New York City', 'NEW YORK-NEWARK, NY-NJ-PA', m.msaname) AS msaname,
       m.cbsaname, d.pop_density
FROM county_cases c
LEFT JOIN whole_numbers n ON n.text = c.fips
LEFT JOIN county_lookup_rows p ON p.source = 'population' AND p.code = n.code
LEFT JOIN county_lookup_rows m ON m.source = 'metro' AND m.code = n.code
LEFT JOIN county_lookup_rows d ON d.source = 'density' AND d.code = n.code
