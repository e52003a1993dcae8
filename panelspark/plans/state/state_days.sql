-- The first tracking report of each state and real day.
WITH dated AS (
    SELECT state AS state_abb, try_strptime(date::VARCHAR, '%Y%m%d')::DATE AS date, * EXCLUDE (state, date)
    FROM tracking
    WHERE regexp_full_match(tracking.date::VARCHAR, '[0-9]{8}')
)
SELECT * EXCLUDE (line_no)
FROM dated
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state_abb, date ORDER BY line_no) = 1
