, rows AS (
    SELECT s.site_name, coalesce(ca.carrier_name, 'Unknown carrier') AS carrier_name, cat.category_name,
           c.sla_sensitive_bool, c.breached_bool
    FROM clean_comms c JOIN dim_site s USING (site_id) JOIN dim_category cat USING (category_id)
    LEFT JOIN dim_carrier ca USING (carrier_id)
), rolled AS (
    SELECT site_name, carrier_name, category_name,
           CAST(3 - grouping(site_name) - grouping(carrier_name) - grouping(category_name) AS INTEGER) AS level,
           CAST(count(*) FILTER (WHERE sla_sensitive_bool = 1) AS BIGINT) AS sensitive_comms,
           CAST(coalesce(sum(CASE WHEN sla_sensitive_bool = 1 THEN coalesce(breached_bool, 0) ELSE 0 END), 0)
                AS BIGINT) AS breach_sum
    FROM rows GROUP BY ROLLUP (site_name, carrier_name, category_name)
)
SELECT level, site_name, carrier_name, category_name, sensitive_comms, breach_sum,
       CASE WHEN sensitive_comms > 0 THEN 100.0 * breach_sum / sensitive_comms END AS breach_pct
FROM rolled
