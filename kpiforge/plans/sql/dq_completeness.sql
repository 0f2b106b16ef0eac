SELECT s.date,
       CAST(count(j.job_id) FILTER (WHERE j.status = 'Delivered') AS BIGINT) AS delivered_jobs,
       CAST(count(j.job_id) FILTER (WHERE j.status = 'Delivered' AND j.delivered_date_key IS NULL) AS BIGINT)
           AS missing_delivered,
       CASE WHEN count(j.job_id) FILTER (WHERE j.status = 'Delivered') = 0 THEN 100.0
            ELSE 100.0 * (1 - count(j.job_id) FILTER (WHERE j.status = 'Delivered' AND j.delivered_date_key IS NULL)
                              / count(j.job_id) FILTER (WHERE j.status = 'Delivered')) END AS completeness
FROM spine s LEFT JOIN clean_jobs j USING (date_key)
GROUP BY s.date
