-- uses: download_rows, settled_days
SELECT * EXCLUDE (reporting_cutoff_start), 'Yes' AS provisional
FROM download_rows
WHERE date > (SELECT coalesce(max(date), '-infinity') FROM settled_days)
