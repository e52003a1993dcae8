-- uses: first_case_reports
SELECT date, count(*) AS n_states, n_states >= 5 AS is_complete, list(line_no ORDER BY line_no)[5] AS completed_by_line,
       coalesce(sum(new_case), 0)::BIGINT AS new_case, coalesce(sum(new_death), 0)::BIGINT AS new_death
FROM first_case_reports
GROUP BY date
