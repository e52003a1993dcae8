-- The rows of the downloads that no later one with the same latest date replaces.
-- uses: download_rows
SELECT * EXCLUDE (downloaded_at)
FROM (SELECT *, max(date) OVER (PARTITION BY downloaded_at) AS snapshot_date FROM download_rows)
WHERE snapshot_date IS NOT NULL
QUALIFY downloaded_at = max(downloaded_at) OVER (PARTITION BY snapshot_date)
