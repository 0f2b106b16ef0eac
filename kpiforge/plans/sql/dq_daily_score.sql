, j AS (
    SELECT date_key, count(*) AS jobs,
           count(*) FILTER (WHERE status = 'Delivered') AS delivered,
           count(*) FILTER (WHERE status = 'Delivered' AND delivered_date_key IS NULL) AS missing,
           avg(coalesce(duplicate_flag, 0)) AS dup_mean,
           sum((job_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (customer_id IS NULL)::INT + (team_id IS NULL)::INT + (carrier_id IS NULL)::INT
               + (product_id IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE value_gbp <= 0) AS viol
    FROM clean_jobs GROUP BY date_key
), c AS (
    SELECT date_key, count(*) AS n,
           sum((comm_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (customer_id IS NULL)::INT + (category_id IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE response_minutes < 0) + count(*) FILTER (WHERE response_minutes > 720)
           + count(*) FILTER (WHERE minutes_spent < 0) + count(*) FILTER (WHERE breached_bool > 1) AS viol
    FROM clean_comms GROUP BY date_key
), i AS (
    SELECT date_key, count(*) AS n,
           sum((incident_id IS NULL)::INT + (date_key IS NULL)::INT + (site_id IS NULL)::INT
               + (incident_type IS NULL)::INT) AS nulls,
           count(*) FILTER (WHERE minutes_lost < 0) + count(*) FILTER (WHERE minutes_lost > 720) AS viol
    FROM clean_incidents GROUP BY date_key
), parts AS (
    SELECT s.date, coalesce(j.missing, 0) AS missing_delivered,
           CASE WHEN coalesce(j.delivered, 0) = 0 THEN 100.0
                ELSE 100.0 * (1 - j.missing / j.delivered) END AS completeness,
           100.0 - least(60.0, 5.0 * 100.0 * coalesce(j.dup_mean, 0)) AS duplicate_score,
           coalesce(j.jobs, 0) * 7 + coalesce(c.n, 0) * 5 + coalesce(i.n, 0) * 4 AS key_cells,
           coalesce(j.nulls, 0) + coalesce(c.nulls, 0) + coalesce(i.nulls, 0) AS null_cells,
           coalesce(j.viol, 0) + coalesce(c.viol, 0) + coalesce(i.viol, 0) AS violations,
           greatest(1, coalesce(j.jobs, 0) + coalesce(c.n, 0) + coalesce(i.n, 0)) AS row_base
    FROM spine s LEFT JOIN j USING (date_key) LEFT JOIN c USING (date_key) LEFT JOIN i USING (date_key)
), scored AS (
    SELECT date, missing_delivered, completeness, duplicate_score,
           CASE WHEN key_cells = 0 THEN 100.0
                ELSE 100.0 - least(100.0, 1400.0 * null_cells / key_cells) END AS null_score,
           100.0 - least(100.0, 800.0 * violations / row_base) AS range_score
    FROM parts
)
SELECT date, round(completeness, 2) AS completeness, round(duplicate_score, 2) AS duplicate_score,
       round(null_score, 2) AS null_score, round(range_score, 2) AS range_score,
       round(0.35 * completeness + 0.25 * duplicate_score + 0.2 * null_score + 0.2 * range_score, 2)
           AS overall,
       CAST(missing_delivered AS BIGINT) AS missing_delivered
FROM scored
