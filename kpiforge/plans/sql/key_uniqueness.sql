, keyed AS (
    SELECT 'dim_site' AS table_name, 'site_id' AS key_column, CAST(site_id AS VARCHAR) AS key_value, md5(CAST(t AS VARCHAR)) AS row_sig FROM dim_site t
    UNION ALL SELECT 'dim_customer', 'customer_id', CAST(customer_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM dim_customer t
    UNION ALL SELECT 'dim_carrier', 'carrier_id', CAST(carrier_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM dim_carrier t
    UNION ALL SELECT 'dim_product', 'product_id', CAST(product_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM dim_product t
    UNION ALL SELECT 'dim_category', 'category_id', CAST(category_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM dim_category t
    UNION ALL SELECT 'fact_jobs', 'job_id', job_id, md5(CAST(t AS VARCHAR)) FROM fact_jobs t
    UNION ALL SELECT 'fact_comms', 'comm_id', comm_id, md5(CAST(t AS VARCHAR)) FROM fact_comms t
    UNION ALL SELECT 'fact_incidents', 'incident_id', incident_id, md5(CAST(t AS VARCHAR)) FROM fact_incidents t
    UNION ALL SELECT 'fact_automation_events', 'event_id', event_id, md5(CAST(t AS VARCHAR)) FROM fact_automation_events t
    UNION ALL SELECT 'automations', 'id', CAST(id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM automations t
    UNION ALL SELECT 'automations', 'name', name, md5(CAST(t AS VARCHAR)) FROM automations t
    UNION ALL SELECT 'feedback', 'id', CAST(id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM feedback t
)
SELECT table_name, key_column, key_value, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT row_sig) AS BIGINT) AS distinct_rows
FROM keyed WHERE key_value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) > 1
