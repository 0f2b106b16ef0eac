SELECT s.date,
       round(coalesce((SELECT sum(c.minutes_spent) FROM clean_comms c
                       WHERE strptime(CAST(c.date_key AS VARCHAR), '%Y%m%d')::DATE
                             BETWEEN s.date - INTERVAL 6 DAY AND s.date), 0) / 60.0, 4) AS value
FROM spine s
