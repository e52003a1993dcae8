-- uses: settled_days, surviving_downloads
WITH provisional AS (
    FROM surviving_downloads QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY snapshot_date, line_no) = 1
)
SELECT state, date,
       CASE WHEN p.state IS NULL THEN 'added' WHEN s.state IS NULL THEN 'withdrawn' ELSE 'settled' END AS action,
       p.currently_hospitalized AS old_hospitalized, s.currently_hospitalized AS new_hospitalized
FROM provisional p FULL JOIN settled_days s USING (state, date)
WHERE (SELECT max(date) FROM settled_days) - date BETWEEN 0 AND 6
