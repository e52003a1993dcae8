-- uses: state_days, state_feed_merge
WITH last_week AS (
    SELECT state_abb, state, pop, positive_increase
    FROM state_days JOIN state_feed_merge USING (state_abb, date)
    QUALIFY row_number() OVER (PARTITION BY state_abb ORDER BY date DESC) <= 7
), rates AS (
    SELECT state_abb, state,
           CASE WHEN count(positive_increase) = count(*) THEN avg(positive_increase) END AS pos_7d_avg, pop,
           CASE WHEN pos_7d_avg IS NOT NULL THEN sum(positive_increase) / nullif(count(*) * pop, 0) END AS pos_7d_perpop
    FROM last_week
    GROUP BY state_abb, state, pop
), placed AS (
    SELECT *, row_number() OVER (ORDER BY pos_7d_perpop DESC NULLS LAST, state, state_abb) AS place FROM rates
)
SELECT * EXCLUDE (place), if(pos_7d_perpop IS NULL, place, avg(place) OVER (PARTITION BY pos_7d_perpop)) AS cases_rank
FROM placed
