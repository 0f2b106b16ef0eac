, j AS (
    SELECT date_key, count(*) AS jobs,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered,
           count(*) FILTER (WHERE status = 'Delivered' AND delivered_date_key IS NULL) AS missing,
           avg(coalesce(duplicate_flag, 0)) AS dup_mean,
           sum((job_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (customer_id IS NULL)::INT + (team_id IS NULL)::INT + (carrier_id IS NULL)::INT
               + (product_id IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE value_gbp <= 0) AS viol
    FROM clean_jobs GROUP BY date_key
), c AS (
    SELECT date_key, count(*) AS n,
           sum((comm_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (customer_id IS NULL)::INT + (category_id IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE response_minutes < 0) + count(*) FILTER (WHERE response_minutes > 720)
           + count(*) FILTER (WHERE minutes_spent < 0) + count(*) FILTER (WHERE breached_bool > 1) AS viol
    FROM clean_comms GROUP BY date_key
), i AS (
    SELECT date_key, count(*) AS n,
           sum((incident_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (incident_type IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE minutes_lost < 0) + count(*) FILTER (WHERE minutes_lost > 720) AS viol
    FROM clean_incidents GROUP BY date_key
), parts AS (
    SELECT s.date, coalesce(j.missing, 0) AS missing_delivered,
           CASE WHEN coalesce(j.delivered, 0) = 0 THEN 100.0
                ELSE 100.0 * (1 - j.missing / j.delivered) END AS completeness,
           100.0 - least(60.0, 5.0 * 100.0 * coalesce(j.dup_mean, 0)) AS duplicate_score,
           coalesce(j.jobs, 0) * 7 + coalesce(c.n, 0) * 5 + coalesce(i.n, 0) * 4 AS key_cells,
           coalesce(j.nulls, 0) + coalesce(c.nulls, 0) + coalesce(i.nulls, 0) AS null_cells,
           coalesce(j.viol, 0) + coalesce(c.viol, 0) + coalesce(i.viol, 0) AS violations,
           greatest(1, coalesce(j.jobs, 0) + coalesce(c.n, 0) + coalesce(i.n, 0)) AS row_base
    FROM spine s LEFT JOIN j USING (date_key) LEFT JOIN c USING (date_key) LEFT JOIN i USING (date_key)
), scored AS (
    SELECT date, missing_delivered, completeness, duplicate_score,
           CASE WHEN key_cells = 0 THEN 100.0
                ELSE 100.0 - least(100.0, 1400.0 * null_cells / key_cells) END AS null_score,
           100.0 - least(100.0, 800.0 * violations / row_base) AS range_score
    FROM parts
), dq_scores AS (
    SELECT date, round(completeness, 2) AS completeness, round(duplicate_score, 2) AS duplicate_score,
           round(null_score, 2) AS null_score, round(range_score, 2) AS range_score,
           round(0.35 * completeness + 0.25 * duplicate_score + 0.2 * null_score + 0.2 * range_score, 2)
               AS overall,
           CAST(missing_delivered AS BIGINT) AS missing_delivered
    FROM scored
), log AS (
    SELECT request_id, min(requested_at) AS requested_at
    FROM api_requests WHERE NOT starts_with(endpoint, '/health') GROUP BY request_id
), days AS (
    SELECT CAST(strptime(CAST(date_key AS VARCHAR), '%Y%m%d') AS DATE) AS d, date_key FROM (
        SELECT date_key FROM clean_comms UNION SELECT date_key FROM clean_events
        UNION SELECT date_key FROM spine)
), comm_day AS (
    SELECT d, coalesce(sum(c.minutes_spent), 0) AS m FROM days LEFT JOIN clean_comms c USING (date_key) GROUP BY d
), event_day AS (
    SELECT d, coalesce(sum(e.hours_saved), 0) AS h, coalesce(sum(e.gbp_saved), 0) AS g
    FROM days LEFT JOIN clean_events e USING (date_key) GROUP BY d
), overall AS (
    SELECT round(0.82 * coalesce(avg(overall), 0) + 0.18 * (0.5 * (
               SELECT CASE WHEN max(date) IS NULL THEN 0.0
                           ELSE greatest(0.0, 100.0 - 10.0 * greatest(0, (DATE '2026-06-30' - max(date)) - 1)) END
               FROM dim_date) + 0.5 * 100.0), 2) AS overall_score
    FROM dq_scores
), wide AS (
    SELECT s.date, s.date_key,
           CASE WHEN coalesce(j.delivered, 0) = 0 THEN 100.0 ELSE 100.0 * j.on_time / j.delivered END
               AS on_time_delivery_pct,
           CASE WHEN coalesce(c.sensitive, 0) = 0 THEN 0.0 ELSE 100.0 * c.breach_sum / c.sensitive END
               AS sla_breach_rate_pct,
           100.0 * coalesce(i.n, 0) / greatest(1, coalesce(j.n, 0)) AS exception_rate_per_100_jobs,
           (SELECT sum(m) FROM comm_day WHERE comm_day.d BETWEEN s.date - INTERVAL 6 DAY AND s.date) / 60.0
               AS manual_workload_hours_weekly,
           (coalesce(c.m, 0) + coalesce(i.m, 0)) / 60.0 * 42 AS cost_leakage_estimate_gbp,
           coalesce(q.overall, (SELECT overall_score FROM overall)) AS data_quality_score,
           (SELECT sum(h) FROM event_day WHERE event_day.d BETWEEN s.date - INTERVAL 6 DAY AND s.date)
               AS automation_impact_hours_weekly,
           (SELECT sum(g) FROM event_day WHERE event_day.d BETWEEN s.date - INTERVAL 6 DAY AND s.date)
               AS automation_impact_gbp_weekly,
           (SELECT sum(g) FROM event_day WHERE event_day.d <= s.date) AS automation_impact_gbp_cumulative,
           100.0 AS framework_adoption_proxy_pct,
           CAST(coalesce(r.n, 0) AS DOUBLE) AS bi_utilisation_proxy_requests,
           coalesce(f.r, 0.0) AS stakeholder_satisfaction_proxy_rating
    FROM spine s
    LEFT JOIN (SELECT date_key, count(*) AS n, count(delivered_date_key) AS delivered,
                      count(*) FILTER (WHERE delivered_date_key <= promised_date_key) AS on_time
               FROM clean_jobs GROUP BY date_key) j USING (date_key)
    LEFT JOIN (SELECT date_key, count(*) FILTER (WHERE sla_sensitive_bool = 1) AS sensitive,
                      sum(CASE WHEN sla_sensitive_bool = 1 THEN coalesce(breached_bool, 0) ELSE 0 END) AS breach_sum,
                      sum(minutes_spent) AS m
               FROM clean_comms GROUP BY date_key) c USING (date_key)
    LEFT JOIN (SELECT date_key, count(*) AS n, sum(minutes_lost) AS m FROM clean_incidents GROUP BY date_key) i
        USING (date_key)
    LEFT JOIN dq_scores q ON q.date = s.date
    LEFT JOIN (SELECT CAST(timezone('UTC', requested_at) AS DATE) AS d, count(*) AS n FROM log GROUP BY 1) r
        ON r.d = s.date
    LEFT JOIN (SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, avg(rating) AS r FROM feedback
               WHERE audit_id IS NOT NULL AND rating BETWEEN 1 AND 5 GROUP BY 1) f ON f.d = s.date
), defs(kpi_name, direction, good, bad, owner_role) AS (
    VALUES ('on_time_delivery_pct', 'high', 95.0, 88.0, 'ops'),
           ('sla_breach_rate_pct', 'low', 5.0, 12.0, 'customer_service'),
           ('exception_rate_per_100_jobs', 'low', 6.0, 12.0, 'ops'),
           ('manual_workload_hours_weekly', 'low', 120.0, 180.0, 'ops'),
           ('cost_leakage_estimate_gbp', 'low', 1800.0, 3500.0, 'finance'),
           ('data_quality_score', 'high', 92.0, 80.0, 'bi_lead'),
           ('automation_impact_hours_weekly', 'high', 18.0, 8.0, 'ops'),
           ('automation_impact_gbp_weekly', 'high', 2200.0, 900.0, 'finance'),
           ('automation_impact_gbp_cumulative', 'high', 18000.0, 6000.0, 'finance'),
           ('framework_adoption_proxy_pct', 'high', 95.0, 80.0, 'bi_lead'),
           ('bi_utilisation_proxy_requests', 'high', 40.0, 10.0, 'bi_lead'),
           ('stakeholder_satisfaction_proxy_rating', 'high', 4.2, 3.4, 'bi_lead')
), long AS (
    UNPIVOT wide ON COLUMNS(* EXCLUDE (date, date_key)) INTO NAME kpi_name VALUE raw_value
)
SELECT l.date, l.date_key, l.kpi_name, round(l.raw_value, 4) AS value,
       CAST(d.good AS DOUBLE) AS target_good, CAST(d.bad AS DOUBLE) AS target_bad, d.owner_role,
       CASE WHEN d.direction = 'high' THEN
                CASE WHEN l.raw_value >= d.good THEN 'good' WHEN l.raw_value >= d.bad THEN 'watch' ELSE 'bad' END
            ELSE CASE WHEN l.raw_value <= d.good THEN 'good' WHEN l.raw_value <= d.bad THEN 'watch' ELSE 'bad' END
       END AS status
FROM long l JOIN defs d USING (kpi_name)

