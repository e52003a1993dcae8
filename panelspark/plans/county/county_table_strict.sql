-- uses: county_enrich
WITH firsts AS (
    FROM county_enrich QUALIFY row_number() OVER (PARTITION BY fips, stname, ctyname, date ORDER BY line_no) = 1
), counted AS (
    SELECT fips, stname, ctyname, date, pop, cases, deaths, caseper1k, deathper1k, msaname, cbsaname, pop_density,
           lag(cases) OVER series AS cases_prior, if(cases_prior IS NULL, cases, cases - cases_prior) AS new_cases,
           lag(deaths) OVER series AS deaths_prior,
           if(deaths_prior IS NULL, deaths, deaths - deaths_prior) AS new_deaths
    FROM firsts
    WINDOW series AS (PARTITION BY fips, stname, ctyname ORDER BY date)
)
SELECT *, CASE WHEN count(new_cases) OVER week = 7 THEN avg(new_cases) OVER week END AS pos_7d_avg,
       CASE WHEN count(new_deaths) OVER week = 7 THEN avg(new_deaths) OVER week END AS death_7d_avg
FROM counted
WINDOW week AS (PARTITION BY fips, stname, ctyname ORDER BY date ROWS 6 PRECEDING)
