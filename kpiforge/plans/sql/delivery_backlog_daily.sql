, days AS (
    SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT strptime(date, '%Y-%m-%d') AS d FROM fact_jobs)
),
candidates AS (
    SELECT site_id, value_gbp, CAST(strptime(CAST(promised_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS promised,
           CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS booked,
           CAST(strptime(CAST(delivered_date_key AS VARCHAR), '%Y%m%d') AS DATE) AS delivered
    FROM clean_jobs
    WHERE duplicate_flag IS DISTINCT FROM 1
      AND (delivered_date_key IS NOT NULL OR lower(trim(status)) = 'in progress')
)
SELECT s.site_id, d.date, count(c.booked) AS open_jobs, count(c.booked) FILTER (c.promised < d.date) AS overdue_jobs,
       coalesce(sum(c.value_gbp) FILTER (c.promised < d.date), 0.0) AS overdue_value_gbp,
       min(c.promised) FILTER (c.promised < d.date) AS oldest_promise
FROM dim_site s CROSS JOIN days d
LEFT JOIN candidates c ON c.site_id = s.site_id AND c.booked <= d.date
    AND (c.delivered IS NULL OR c.delivered > d.date)
GROUP BY s.site_id, d.date
