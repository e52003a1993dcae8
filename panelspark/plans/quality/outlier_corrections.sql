-- uses: daily_count_outliers
SELECT row_number() OVER (ORDER BY state_abb, date, measure) AS line_no, measure AS column_name, state_abb AS code,
       NULL::VARCHAR AS name_fragment, date, TRY_CAST(floor(typical) AS BIGINT)::VARCHAR AS value, reported
FROM daily_count_outliers
