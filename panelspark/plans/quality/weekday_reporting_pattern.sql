-- uses: state_days
WITH weeks AS (
    SELECT state_abb, date, positive_increase, death_increase,
           sum(positive_increase) OVER around AS week_cases, sum(death_increase) OVER around AS week_deaths
    FROM state_days
    WINDOW around AS (PARTITION BY state_abb ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
    QUALIFY count(positive_increase + death_increase) OVER around = 7
)
SELECT state_abb, dayname(date) AS weekday, count(*) AS n_days,
       7 * sum(positive_increase) / nullif(sum(week_cases), 0) AS case_factor,
       7 * sum(death_increase) / nullif(sum(week_deaths), 0) AS death_factor
FROM weeks
GROUP BY state_abb, weekday
