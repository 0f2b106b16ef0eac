SELECT fact, row_id, derived, source, derived = source AS agrees FROM (
SELECT 'comm' AS fact, comm_id AS row_id,
       CASE WHEN sla_sensitive_bool <> 1 THEN '0' WHEN response_minutes IS NULL THEN NULL
            WHEN response_minutes > 90 THEN '1' ELSE '0' END AS derived,
       CAST(breached_bool AS VARCHAR) AS source
FROM clean_comms
UNION ALL
SELECT 'incident', incident_id,
       CASE WHEN minutes_lost >= 150 THEN 'High' WHEN minutes_lost >= 70 THEN 'Medium'
            WHEN minutes_lost IS NOT NULL THEN 'Low' END,
       severity
FROM clean_incidents
UNION ALL
SELECT 'job', job_id,
       CASE WHEN delivered_date_key IS NOT NULL AND delivered_date_key <= 20260629 THEN 'Delivered'
            ELSE 'In Progress' END,
       status
FROM clean_jobs
)
