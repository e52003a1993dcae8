-- uses: download_rows
SELECT * EXCLUDE (reporting_cutoff_start)
FROM download_rows
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY downloaded_at, line_no) = 1
