SELECT s.date,
       CAST(coalesce(c.sensitive, 0) AS BIGINT) AS sensitive_comms,
       CAST(coalesce(c.breach_sum, 0) AS BIGINT) AS breach_sum,
       round(CASE WHEN coalesce(c.sensitive, 0) = 0 THEN 0.0
                  ELSE 100.0 * c.breach_sum / c.sensitive END, 4) AS value
FROM spine s
LEFT JOIN (
    SELECT date_key,
           count(*) FILTER (WHERE sla_sensitive_bool = 1) AS sensitive,
           sum(CASE WHEN sla_sensitive_bool = 1 THEN coalesce(breached_bool, 0) ELSE 0 END) AS breach_sum
    FROM clean_comms GROUP BY date_key
) c USING (date_key)
