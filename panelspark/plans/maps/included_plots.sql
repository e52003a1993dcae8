-- The included plots with their size, price and status colour.
WITH numbers AS (
    SELECT DISTINCT text, try_cast(text AS DOUBLE) AS value
    FROM (SELECT unnest([katha, price, statuscode]) AS text FROM map_sheets)
    WHERE regexp_full_match(text, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
)
SELECT m.*, k.value AS katha_number, p.value AS price_number,
       CASE s.value WHEN 2 THEN 'red' WHEN 1 THEN 'blue' WHEN 0 THEN 'green' ELSE '#FFFFFF' END AS fill_color
FROM map_sheets m
LEFT JOIN numbers k ON k.text = katha
LEFT JOIN numbers p ON p.text = price
LEFT JOIN numbers s ON s.text = statuscode
WHERE layer = 'plots' AND include = 'y'
