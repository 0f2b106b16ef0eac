WITH
clean_jobs AS (
    SELECT job_id, CAST(date_key AS INTEGER) AS date_key, site_id, customer_id, team_id, carrier_id,
           product_id,
           CASE WHEN regexp_full_match(trim(value_gbp), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(trim(value_gbp) AS DOUBLE) END AS value_gbp,
           CAST(promised_date_key AS INTEGER) AS promised_date_key,
           CAST(delivered_date_key AS INTEGER) AS delivered_date_key,
           status, priority, duplicate_flag, source_batch
    FROM (SELECT DISTINCT * FROM fact_jobs)
),
clean_comms AS (
    SELECT comm_id, CAST(date_key AS INTEGER) AS date_key, site_id, customer_id, category_id, channel,
           minutes_spent, CAST(sla_sensitive_bool AS INTEGER) AS sla_sensitive_bool,
           CASE WHEN regexp_full_match(trim(response_minutes), '[+-]?[0-9]+')
                THEN CAST(trim(response_minutes) AS BIGINT) END AS response_minutes,
           CAST(breached_bool AS INTEGER) AS breached_bool, job_id, carrier_id, product_id
    FROM (SELECT DISTINCT * FROM fact_comms)
),
clean_incidents AS (
    SELECT incident_id, CAST(date_key AS INTEGER) AS date_key, site_id, job_id, incident_type, severity,
           minutes_lost, product_id
    FROM (SELECT DISTINCT * FROM fact_incidents)
),
clean_events AS (
    SELECT event_id, CAST(date_key AS INTEGER) AS date_key, site_id, event_type, hours_saved, gbp_saved, notes
    FROM (SELECT DISTINCT * FROM fact_automation_events)
),
observed_dates AS (
    SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM fact_jobs
    UNION ALL SELECT CAST(try_strptime(promised_date, '%Y-%m-%d') AS DATE) FROM fact_jobs
    UNION ALL SELECT CAST(try_strptime(delivered_date, '%Y-%m-%d') AS DATE) FROM fact_jobs
    UNION ALL SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) FROM fact_comms
    UNION ALL SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) FROM fact_incidents
    UNION ALL SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) FROM fact_automation_events
),
dim_date AS (
    SELECT DISTINCT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date
    FROM observed_dates WHERE d IS NOT NULL
),
spine AS (
    SELECT date, date_key FROM dim_date WHERE date_key IN (SELECT date_key FROM clean_jobs)
)
