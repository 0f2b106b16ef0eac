, parts AS (
    SELECT j.date_key, s.site_name, count(*) AS jobs, count(j.delivered_date_key) AS delivered,
           count(*) FILTER (WHERE j.delivered_date_key <= j.promised_date_key) AS on_time,
           0 AS sensitive, 0 AS breach_sum, 0 AS comm_minutes, 0 AS incidents, 0 AS minutes_lost
    FROM clean_jobs j JOIN dim_site s USING (site_id) GROUP BY 1, 2
    UNION ALL
    SELECT c.date_key, s.site_name, 0, 0, 0, count(*) FILTER (WHERE c.sla_sensitive_bool = 1),
           coalesce(sum(CASE WHEN c.sla_sensitive_bool = 1 THEN coalesce(c.breached_bool, 0) ELSE 0 END), 0),
           coalesce(sum(c.minutes_spent), 0), 0, 0
    FROM clean_comms c JOIN dim_site s USING (site_id) GROUP BY 1, 2
    UNION ALL
    SELECT i.date_key, s.site_name, 0, 0, 0, 0, 0, 0, count(*), coalesce(sum(i.minutes_lost), 0)
    FROM clean_incidents i JOIN dim_site s USING (site_id) GROUP BY 1, 2
), rows AS (
    SELECT date_key, site_name, false AS all_sites, sum(jobs) AS jobs, sum(delivered) AS delivered,
           sum(on_time) AS on_time, sum(sensitive) AS sensitive, sum(breach_sum) AS breach_sum,
           sum(comm_minutes) AS comm_minutes, sum(incidents) AS incidents, sum(minutes_lost) AS minutes_lost
    FROM parts GROUP BY 1, 2
    UNION ALL
    SELECT date_key, NULL, true, sum(jobs), sum(delivered), sum(on_time), sum(sensitive), sum(breach_sum),
           sum(comm_minutes), sum(incidents), sum(minutes_lost)
    FROM parts GROUP BY 1
)
SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date, site_name, all_sites,
       CASE WHEN delivered > 0 THEN 100.0 * on_time / delivered END AS on_time_pct,
       CASE WHEN sensitive > 0 THEN 100.0 * breach_sum / sensitive END AS breach_pct,
       CASE WHEN jobs > 0 THEN 100.0 * incidents / jobs END AS exceptions_per_100,
       comm_minutes / 60.0 AS workload_hours,
       (comm_minutes + minutes_lost) / 60.0 * 42 AS cost_leakage_gbp
FROM rows
