, days AS (
    SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
           coalesce(sum(minutes_spent), 0) / 60.0 AS hours
    FROM clean_comms GROUP BY date_key
)
SELECT d.date, (SELECT avg(o.hours) FROM days o WHERE o.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) AS value
FROM days d
