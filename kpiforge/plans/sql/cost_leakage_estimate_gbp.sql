SELECT s.date,
       round((coalesce(c.m, 0) + coalesce(i.m, 0)) / 60.0 * 42, 4) AS value
FROM spine s
LEFT JOIN (SELECT date_key, sum(minutes_spent) AS m FROM clean_comms GROUP BY date_key) c USING (date_key)
LEFT JOIN (SELECT date_key, sum(minutes_lost) AS m FROM clean_incidents GROUP BY date_key) i USING (date_key)
