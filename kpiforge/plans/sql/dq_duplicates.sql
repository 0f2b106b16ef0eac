SELECT s.date,
       100.0 * avg(coalesce(j.duplicate_flag, 0)) AS duplicate_rate_pct,
       100.0 - least(60.0, 5.0 * 100.0 * avg(coalesce(j.duplicate_flag, 0))) AS duplicate_score
FROM spine s JOIN clean_jobs j USING (date_key)
GROUP BY s.date
