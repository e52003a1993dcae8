-- The first lookup row of each state name.
SELECT * FROM state_lookups QUALIFY row_number() OVER (PARTITION BY state_name ORDER BY line_no) = 1
