-- uses: coded_county_days, county_lookup_rows
WITH areas AS (
    SELECT if(d.county = 'New York City', 'NEW YORK-NEWARK, NY-NJ-PA', m.msaname) AS msaname, date,
           count(*) AS n_counties, coalesce(sum(new_cases), 0)::BIGINT AS new_cases
    FROM coded_county_days d LEFT JOIN county_lookup_rows m ON m.source = 'metro' AND m.code = d.code
    GROUP BY ALL
), averaged AS (
    SELECT *, avg(new_cases) OVER (PARTITION BY msaname ORDER BY date ROWS 6 PRECEDING) AS pos_7d_avg
    FROM areas
    WHERE msaname IS NOT NULL
)
SELECT *, (pos_7d_avg - lag(pos_7d_avg, 7) OVER series) / nullif(lag(pos_7d_avg, 7) OVER series, 0) AS pos_incr_week
FROM averaged
WINDOW series AS (PARTITION BY msaname ORDER BY date)
