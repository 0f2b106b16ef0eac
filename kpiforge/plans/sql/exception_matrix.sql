SELECT p.product_family, i.incident_type, CAST(count(*) AS BIGINT) AS incidents
FROM clean_incidents i JOIN dim_product p ON p.product_id = i.product_id
GROUP BY 1, 2
