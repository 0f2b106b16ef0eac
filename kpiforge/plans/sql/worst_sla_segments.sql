, groups AS (
    SELECT s2.date, s.site_name, cu.tier AS customer_tier, count(*) AS comm_count,
           count(*) FILTER (WHERE c.sla_sensitive_bool = 1 AND c.breached_bool = 1) AS b,
           count(*) FILTER (WHERE c.sla_sensitive_bool = 1) AS n
    FROM clean_comms c
    JOIN spine s2 ON s2.date_key = c.date_key
    JOIN dim_site s ON s.site_id = c.site_id
    JOIN dim_customer cu ON cu.customer_id = c.customer_id
    GROUP BY 1, 2, 3 HAVING count(*) > 5
), scored AS (
    SELECT *, CASE WHEN n > 0 THEN 100.0 * b / n END AS breach_rate_pct FROM groups
)
SELECT date, rank, site_name, customer_tier, breach_rate_pct, comm_count FROM (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY breach_rate_pct DESC NULLS LAST,
                                         site_name, customer_tier) AS INTEGER) AS rank,
           site_name, customer_tier, breach_rate_pct, CAST(comm_count AS BIGINT) AS comm_count
    FROM scored) WHERE rank <= 10
