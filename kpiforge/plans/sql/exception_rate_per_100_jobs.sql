SELECT s.date,
       CAST(coalesce(i.n, 0) AS BIGINT) AS incidents,
       CAST(coalesce(j.n, 0) AS BIGINT) AS jobs,
       round(100.0 * coalesce(i.n, 0) / greatest(1, coalesce(j.n, 0)), 4) AS value
FROM spine s
LEFT JOIN (SELECT date_key, count(*) AS n FROM clean_incidents GROUP BY date_key) i USING (date_key)
LEFT JOIN (SELECT date_key, count(*) AS n FROM clean_jobs GROUP BY date_key) j USING (date_key)
