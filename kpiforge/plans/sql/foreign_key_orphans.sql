, refs AS (
    SELECT 'fact_jobs' AS child_table, 'site_id' AS child_column, 'dim_site' AS parent_table,
           CAST(site_id AS VARCHAR) AS key_value FROM fact_jobs WHERE site_id NOT IN (SELECT site_id FROM dim_site)
    UNION ALL SELECT 'fact_comms', 'site_id', 'dim_site', CAST(site_id AS VARCHAR) FROM fact_comms WHERE site_id NOT IN (SELECT site_id FROM dim_site)
    UNION ALL SELECT 'fact_incidents', 'site_id', 'dim_site', CAST(site_id AS VARCHAR) FROM fact_incidents WHERE site_id NOT IN (SELECT site_id FROM dim_site)
    UNION ALL SELECT 'fact_automation_events', 'site_id', 'dim_site', CAST(site_id AS VARCHAR) FROM fact_automation_events WHERE site_id NOT IN (SELECT site_id FROM dim_site)
    UNION ALL SELECT 'fact_jobs', 'customer_id', 'dim_customer', CAST(customer_id AS VARCHAR) FROM fact_jobs WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL SELECT 'fact_jobs', 'carrier_id', 'dim_carrier', CAST(carrier_id AS VARCHAR) FROM fact_jobs WHERE carrier_id NOT IN (SELECT carrier_id FROM dim_carrier)
    UNION ALL SELECT 'fact_jobs', 'product_id', 'dim_product', CAST(product_id AS VARCHAR) FROM fact_jobs WHERE product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL SELECT 'fact_comms', 'customer_id', 'dim_customer', CAST(customer_id AS VARCHAR) FROM fact_comms WHERE customer_id NOT IN (SELECT customer_id FROM dim_customer)
    UNION ALL SELECT 'fact_comms', 'carrier_id', 'dim_carrier', CAST(carrier_id AS VARCHAR) FROM fact_comms WHERE carrier_id NOT IN (SELECT carrier_id FROM dim_carrier)
    UNION ALL SELECT 'fact_comms', 'product_id', 'dim_product', CAST(product_id AS VARCHAR) FROM fact_comms WHERE product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL SELECT 'fact_comms', 'category_id', 'dim_category', CAST(category_id AS VARCHAR) FROM fact_comms WHERE category_id NOT IN (SELECT category_id FROM dim_category)
    UNION ALL SELECT 'fact_incidents', 'product_id', 'dim_product', CAST(product_id AS VARCHAR) FROM fact_incidents WHERE product_id NOT IN (SELECT product_id FROM dim_product)
    UNION ALL SELECT 'fact_comms', 'job_id', 'fact_jobs', job_id FROM fact_comms WHERE job_id NOT IN (SELECT job_id FROM fact_jobs)
    UNION ALL SELECT 'fact_incidents', 'job_id', 'fact_jobs', job_id FROM fact_incidents WHERE job_id NOT IN (SELECT job_id FROM fact_jobs)
)
SELECT child_table, child_column, parent_table, key_value, CAST(count(*) AS BIGINT) AS orphan_rows
FROM refs WHERE key_value IS NOT NULL GROUP BY 1, 2, 3, 4
