-- uses: tracking_trends
SELECT t.state_abb, t.date AS max_date, t.pos_7d_avg AS avg_now,
       w1.pos_7d_avg AS avg_one_week, w2.pos_7d_avg AS avg_two_weeks,
       (avg_now - avg_one_week) / nullif(avg_one_week, 0) AS change_one_week,
       (avg_now - avg_two_weeks) / nullif(avg_two_weeks, 0) AS change_two_weeks,
       CASE sign(avg_now - avg_one_week) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat'
            ELSE 'unknown' END AS direction
FROM tracking_trends t
LEFT JOIN tracking_trends w1 ON w1.state_abb = t.state_abb AND w1.date = t.date - 7
LEFT JOIN tracking_trends w2 ON w2.state_abb = t.state_abb AND w2.date = t.date - 14
QUALIFY t.date = max(t.date) OVER (PARTITION BY t.state_abb)
