SELECT s.date,
       CAST(coalesce(j.delivered, 0) AS BIGINT) AS delivered_jobs,
       CAST(coalesce(j.on_time, 0) AS BIGINT) AS on_time_jobs,
       round(CASE WHEN coalesce(j.delivered, 0) = 0 THEN 100.0
                  ELSE 100.0 * j.on_time / j.delivered END, 4) AS value
FROM spine s
LEFT JOIN (
    SELECT date_key, count(delivered_date_key) AS delivered,
           count(*) FILTER (WHERE delivered_date_key <= promised_date_key) AS on_time
    FROM clean_jobs GROUP BY date_key
) j USING (date_key)
