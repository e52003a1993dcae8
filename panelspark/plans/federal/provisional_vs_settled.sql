-- uses: settled_days, stream_first_report
WITH pairs AS (
    SELECT state, f.currently_hospitalized AS reported, s.currently_hospitalized AS settled
    FROM stream_first_report f JOIN settled_days s USING (state, date)
)
SELECT state, count(*) AS n_pairs, count(*) FILTER (reported <> settled) AS n_revised,
       avg(abs(reported - settled)) AS mean_abs_revision,
       sum(reported - settled) / nullif(sum(settled), 0) AS relative_bias
FROM pairs
WHERE reported IS NOT NULL AND settled IS NOT NULL
GROUP BY state
