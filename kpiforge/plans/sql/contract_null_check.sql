, cols AS (
    SELECT 'fact_jobs' AS table_name, unnest(['job_id', 'date_key', 'site_id', 'customer_id', 'team_id',
           'carrier_id', 'product_id', 'value_gbp', 'promised_date_key', 'status', 'priority',
           'duplicate_flag', 'source_batch']) AS column_name
    UNION ALL SELECT 'fact_comms', unnest(['comm_id', 'date_key', 'site_id', 'customer_id', 'category_id',
           'channel', 'minutes_spent', 'sla_sensitive_bool', 'response_minutes', 'breached_bool', 'job_id',
           'carrier_id', 'product_id'])
    UNION ALL SELECT 'fact_incidents', unnest(['incident_id', 'date_key', 'site_id', 'job_id', 'incident_type',
           'severity', 'minutes_lost', 'product_id'])
    UNION ALL SELECT 'fact_automation_events', unnest(['event_id', 'date_key', 'site_id', 'event_type',
           'hours_saved', 'gbp_saved'])
), counts AS (
    SELECT 'fact_jobs' AS table_name, k AS column_name, v AS null_count FROM (
        UNPIVOT (SELECT count(*) - count(job_id) AS job_id, count(*) - count(date_key) AS date_key,
                        count(*) - count(site_id) AS site_id, count(*) - count(customer_id) AS customer_id,
                        count(*) - count(team_id) AS team_id, count(*) - count(carrier_id) AS carrier_id,
                        count(*) - count(product_id) AS product_id, count(*) - count(value_gbp) AS value_gbp,
                        count(*) - count(promised_date_key) AS promised_date_key,
                        count(*) - count(status) AS status, count(*) - count(priority) AS priority,
                        count(*) - count(duplicate_flag) AS duplicate_flag,
                        count(*) - count(source_batch) AS source_batch FROM clean_jobs)
        ON COLUMNS(*) INTO NAME k VALUE v)
    UNION ALL SELECT 'fact_comms', k, v FROM (
        UNPIVOT (SELECT count(*) - count(comm_id) AS comm_id, count(*) - count(date_key) AS date_key,
                        count(*) - count(site_id) AS site_id, count(*) - count(customer_id) AS customer_id,
                        count(*) - count(category_id) AS category_id, count(*) - count(channel) AS channel,
                        count(*) - count(minutes_spent) AS minutes_spent,
                        count(*) - count(sla_sensitive_bool) AS sla_sensitive_bool,
                        count(*) - count(response_minutes) AS response_minutes,
                        count(*) - count(breached_bool) AS breached_bool, count(*) - count(job_id) AS job_id,
                        count(*) - count(carrier_id) AS carrier_id,
                        count(*) - count(product_id) AS product_id FROM clean_comms)
        ON COLUMNS(*) INTO NAME k VALUE v)
    UNION ALL SELECT 'fact_incidents', k, v FROM (
        UNPIVOT (SELECT count(*) - count(incident_id) AS incident_id, count(*) - count(date_key) AS date_key,
                        count(*) - count(site_id) AS site_id, count(*) - count(job_id) AS job_id,
                        count(*) - count(incident_type) AS incident_type, count(*) - count(severity) AS severity,
                        count(*) - count(minutes_lost) AS minutes_lost,
                        count(*) - count(product_id) AS product_id FROM clean_incidents)
        ON COLUMNS(*) INTO NAME k VALUE v)
    UNION ALL SELECT 'fact_automation_events', k, v FROM (
        UNPIVOT (SELECT count(*) - count(event_id) AS event_id, count(*) - count(date_key) AS date_key,
                        count(*) - count(site_id) AS site_id, count(*) - count(event_type) AS event_type,
                        count(*) - count(hours_saved) AS hours_saved,
                        count(*) - count(gbp_saved) AS gbp_saved FROM clean_events)
        ON COLUMNS(*) INTO NAME k VALUE v)
)
SELECT c.table_name, c.column_name, CAST(n.null_count AS BIGINT) AS null_count
FROM cols c JOIN counts n USING (table_name, column_name)
