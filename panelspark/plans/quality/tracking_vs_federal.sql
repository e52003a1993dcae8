-- uses: first_case_reports, state_days
SELECT state_abb, date_trunc('week', t.date)::DATE AS week_start, count(*) AS n_days,
       sum(positive_increase)::BIGINT AS tracking_cases, sum(new_case)::BIGINT AS federal_cases,
       sum(death_increase)::BIGINT AS tracking_deaths, sum(new_death)::BIGINT AS federal_deaths,
       (tracking_cases - federal_cases) / nullif(federal_cases, 0) AS cases_gap,
       (tracking_deaths - federal_deaths) / nullif(federal_deaths, 0) AS deaths_gap
FROM state_days t JOIN first_case_reports f ON f.state = t.state_abb AND f.date = t.date
WHERE positive_increase + death_increase + new_case + new_death IS NOT NULL
GROUP BY state_abb, week_start
