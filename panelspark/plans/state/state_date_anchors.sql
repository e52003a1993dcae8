-- uses: state_days
SELECT state_abb, date, max(date) OVER (PARTITION BY state_abb) AS max_date,
       max_date - 7 AS one_week_date, max_date - 14 AS two_week_date, if(date = max_date, 'Yes', 'No') AS max_date_ind,
       if(date = one_week_date, 'Yes', 'No') AS one_wk_ind, if(date = two_week_date, 'Yes', 'No') AS two_week_ind,
       dayname(date) AS weekday, dayname(max_date) AS max_weekday,
       if(weekday = max_weekday, 'Yes', 'No') AS weekday_match
FROM state_days
