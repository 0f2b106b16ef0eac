, cats AS (
    SELECT DISTINCT c.job_id, c.date_key, cat.category_name
    FROM clean_comms c JOIN dim_category cat ON cat.category_id = c.category_id
    WHERE c.job_id IS NOT NULL
), star AS (
    SELECT j.job_id, i.incident_id, d.date, s.site_name, cu.tier AS customer_tier,
           coalesce(k.category_name, 'No comm category') AS category_name,
           coalesce(i.incident_type, 'No incident') AS incident_type,
           ca.carrier_name, p.product_family
    FROM clean_jobs j
    JOIN dim_date d ON d.date_key = j.date_key
    JOIN dim_site s ON s.site_id = j.site_id
    JOIN dim_customer cu ON cu.customer_id = j.customer_id
    JOIN dim_carrier ca ON ca.carrier_id = j.carrier_id
    JOIN dim_product p ON p.product_id = j.product_id
    LEFT JOIN clean_incidents i ON i.job_id = j.job_id
    LEFT JOIN cats k ON k.job_id = j.job_id AND k.date_key = j.date_key
), stacked AS (
    SELECT date, 'site' AS dimension, site_name AS segment, job_id, incident_id FROM star
    UNION ALL SELECT date, 'customer_tier', customer_tier, job_id, incident_id FROM star
    UNION ALL SELECT date, 'category', category_name, job_id, incident_id FROM star
    UNION ALL SELECT date, 'incident_type', incident_type, job_id, incident_id FROM star
    UNION ALL SELECT date, 'carrier', carrier_name, job_id, incident_id FROM star
    UNION ALL SELECT date, 'product_family', product_family, job_id, incident_id FROM star
)
SELECT date, dimension, segment,
       CAST(count(DISTINCT incident_id) AS BIGINT) AS numerator,
       CAST(count(DISTINCT job_id) AS BIGINT) AS denominator
FROM stacked GROUP BY date, dimension, segment
