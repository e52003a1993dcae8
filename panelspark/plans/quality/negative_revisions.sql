-- uses: county_days
WITH totals AS (
    SELECT state, county, date, 'cases' AS measure, cases AS total FROM county_days
    UNION ALL SELECT state, county, date, 'deaths', deaths FROM county_days
)
SELECT state, county, date, measure, lag(date) OVER series AS prior_date, lag(total) OVER series AS prior_total,
       total, total - prior_total AS revision
FROM totals
WINDOW series AS (PARTITION BY state, county, measure ORDER BY date)
QUALIFY revision < 0
