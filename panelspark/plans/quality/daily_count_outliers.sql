-- uses: state_days
WITH counts AS (
    SELECT state_abb, date, unnest(['positive_increase', 'death_increase', 'total_test_results_increase']) AS measure,
           unnest([positive_increase, death_increase, total_test_results_increase]) AS reported
    FROM state_days
)
SELECT *, median(reported) OVER around AS typical
FROM counts
WINDOW around AS (
    PARTITION BY state_abb, measure ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(reported) OVER around >= 3 AND abs(reported - typical) > 5 * greatest(abs(typical), 20)
