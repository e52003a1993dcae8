-- uses: provisional_rows
SELECT date, coalesce(sum(currently_hospitalized), 0)::BIGINT AS currently_hospitalized,
       count(*) AS n_rows, count(DISTINCT state) AS n_states
FROM provisional_rows
WHERE date >= (SELECT max(date) - 5 FROM provisional_rows)
GROUP BY date
