WITH texts AS (
    SELECT 'tracking' AS feed, date::VARCHAR AS date_text FROM tracking
    UNION ALL SELECT 'lab_tests', date FROM lab_tests
    UNION ALL SELECT 'case_death', submission_date FROM case_death
    UNION ALL SELECT 'hospital_history', date FROM hospital_history
    UNION ALL SELECT 'hospital_daily', reporting_cutoff_start FROM hospital_daily
), spellings AS (
    SELECT feed, date_text, count(*) AS n_rows,
           translate(regexp_extract(date_text, '^ *([^ T]*)', 1), '/.', '--') AS day
    FROM texts
    WHERE date_text IS NOT NULL
    GROUP BY feed, date_text
)
SELECT feed, date_text,
       CASE WHEN feed IN ('tracking', 'lab_tests') AND regexp_full_match(day, '\d{8}')
            THEN try_strptime(day, '%Y%m%d')
            WHEN feed IN ('case_death', 'lab_tests') AND regexp_full_match(day, '\d\d?-\d\d?-\d{4}')
            THEN try_strptime(day, '%m-%d-%Y')
            WHEN feed NOT IN ('tracking', 'case_death') AND regexp_full_match(day, '\d{4}-\d\d?-\d\d?')
            THEN try_strptime(day, '%Y-%m-%d')
       END::DATE AS date,
       dayname(date) AS weekday, (date - DATE '1970-01-01')::INTEGER AS epoch_day, n_rows
FROM spellings
