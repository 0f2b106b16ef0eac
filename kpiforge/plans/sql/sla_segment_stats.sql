, star AS (
    SELECT d.date, s.site_name, cu.tier AS customer_tier, cat.category_name,
           coalesce(i.incident_type, 'No incident') AS incident_type,
           coalesce(ca.carrier_name, 'Unknown carrier') AS carrier_name,
           coalesce(p.product_family, 'Unknown product') AS product_family,
           c.sla_sensitive_bool, c.breached_bool
    FROM clean_comms c
    JOIN dim_date d ON d.date_key = c.date_key
    JOIN dim_site s ON s.site_id = c.site_id
    JOIN dim_customer cu ON cu.customer_id = c.customer_id
    JOIN dim_category cat ON cat.category_id = c.category_id
    LEFT JOIN clean_incidents i ON i.job_id = c.job_id
    LEFT JOIN dim_carrier ca ON ca.carrier_id = c.carrier_id
    LEFT JOIN dim_product p ON p.product_id = c.product_id
), stacked AS (
    SELECT date, 'site' AS dimension, site_name AS segment, sla_sensitive_bool, breached_bool FROM star
    UNION ALL SELECT date, 'customer_tier', customer_tier, sla_sensitive_bool, breached_bool FROM star
    UNION ALL SELECT date, 'category', category_name, sla_sensitive_bool, breached_bool FROM star
    UNION ALL SELECT date, 'incident_type', incident_type, sla_sensitive_bool, breached_bool FROM star
    UNION ALL SELECT date, 'carrier', carrier_name, sla_sensitive_bool, breached_bool FROM star
    UNION ALL SELECT date, 'product_family', product_family, sla_sensitive_bool, breached_bool FROM star
)
SELECT date, dimension, segment,
       CAST(count(*) FILTER (WHERE sla_sensitive_bool = 1 AND breached_bool = 1) AS BIGINT) AS numerator,
       CAST(count(*) FILTER (WHERE sla_sensitive_bool = 1) AS BIGINT) AS denominator
FROM stacked GROUP BY date, dimension, segment
