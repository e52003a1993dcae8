-- uses: federal_table, provisional_rows
SELECT 'cases' AS feed, max(date) AS last_date FROM federal_table WHERE new_case IS NOT NULL
UNION ALL SELECT 'testing', max(date) FROM federal_table WHERE new_tests IS NOT NULL
UNION ALL SELECT 'hospital', max(date) FROM provisional_rows WHERE currently_hospitalized IS NOT NULL
