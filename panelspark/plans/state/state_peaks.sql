-- uses: tracking_trends
WITH heights AS (
    SELECT state_abb, date, pos_7d_avg, death_7d_avg,
           max(pos_7d_avg) OVER state AS max_pos, max(death_7d_avg) OVER state AS max_deaths
    FROM tracking_trends
    WINDOW state AS (PARTITION BY state_abb)
)
SELECT *, max(date) FILTER (pos_7d_avg = max_pos) OVER state AS max_pos_date,
       max(date) FILTER (death_7d_avg = max_deaths) OVER state AS max_death_date,
       (date - max_pos_date)::INTEGER AS days_since_peak_pos, (date - max_death_date)::INTEGER AS days_since_peak_death,
       (max_deaths - death_7d_avg) / nullif(max_deaths, 0) AS perc_decl_fr_death_peak
FROM heights
WINDOW state AS (PARTITION BY state_abb)
