-- uses: county_table, mobility_table, state_table
SELECT 'counties' AS output, count(*) AS n_rows, count(DISTINCT (stname, ctyname)) AS n_places,
       min(date) AS first_date, max(date) AS last_date
FROM county_table
UNION ALL SELECT 'states', count(*), count(DISTINCT state_abb), min(date), max(date) FROM state_table
UNION ALL SELECT 'mobility', count(*), count(DISTINCT (state, county)), min(date), max(date) FROM mobility_table
