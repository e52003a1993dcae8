-- uses: state_death_outlook
SELECT state_abb, count(*) AS n_days, avg(deaths_proj_2wks) AS mean_projected, avg(deaths_in_14days) AS mean_outcome,
       avg(abs(deaths_proj_2wks - deaths_in_14days)) AS mean_abs_error
FROM state_death_outlook
WHERE deaths_proj_2wks IS NOT NULL AND deaths_in_14days IS NOT NULL
GROUP BY state_abb
