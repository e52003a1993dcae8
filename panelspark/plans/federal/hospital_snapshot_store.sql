-- uses: surviving_downloads
SELECT * REPLACE (nullif(state, '') AS state, nullif(reporting_cutoff_start, '') AS reporting_cutoff_start)
FROM surviving_downloads
