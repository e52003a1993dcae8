WITH firsts AS (
    FROM state_cases QUALIFY row_number() OVER (PARTITION BY state, date ORDER BY line_no) = 1
), daily AS (
    SELECT state, date, coalesce(deaths - lag(deaths) OVER (PARTITION BY state ORDER BY date), deaths) AS new_deaths
    FROM firsts
), summed AS (
    SELECT *, CASE WHEN count(new_deaths) OVER period = 14 THEN sum(new_deaths) OVER period END::BIGINT AS deaths_14,
           deaths_14 / 14 AS avg_14
    FROM daily
    WINDOW period AS (PARTITION BY state ORDER BY date ROWS 13 PRECEDING)
)
SELECT *, lag(avg_14, 14) OVER (PARTITION BY state ORDER BY date) AS prior_avg_14,
       (avg_14 - prior_avg_14) / nullif(prior_avg_14, 0) AS growth,
       CASE WHEN growth > 0 THEN 'Yes' WHEN growth <= 0 THEN 'No' END AS rising
FROM summed
