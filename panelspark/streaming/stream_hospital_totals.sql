-- uses: stream_first_report
SELECT date, count(*) AS n_states, count(currently_hospitalized) AS n_reporting,
       coalesce(sum(currently_hospitalized), 0)::BIGINT AS currently_hospitalized,
       coalesce(sum(staffed_icu_adult_patients_confirmed_and_suspected_covid), 0)::BIGINT AS icu_patients
FROM stream_first_report
GROUP BY date
