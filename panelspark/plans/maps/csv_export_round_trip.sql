SELECT row_id, map_id, nullif(COLUMNS('^(layer|include|geometry|name|description|plot|price|lat|lon)$'), '') AS "\1"
FROM map_sheets
