-- The first lookup row of each state code.
SELECT * FROM state_lookups QUALIFY row_number() OVER (PARTITION BY state_code ORDER BY line_no) = 1
