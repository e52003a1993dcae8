-- The snapshot rows from after the end of the settled history.
-- uses: settled_days, surviving_downloads
SELECT * FROM surviving_downloads WHERE date > (SELECT coalesce(max(date), '-infinity') FROM settled_days)
