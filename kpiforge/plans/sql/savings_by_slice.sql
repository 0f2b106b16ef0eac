, days AS (
    SELECT s.site_name, CAST(strptime(CAST(e.date_key AS VARCHAR), '%Y%m%d') AS DATE) AS date,
           coalesce(sum(e.hours_saved), 0) AS h, coalesce(sum(e.gbp_saved), 0) AS g
    FROM clean_events e JOIN dim_site s USING (site_id) GROUP BY 1, 2
)
SELECT d.site_name, d.date,
       (SELECT sum(o.h) FROM days o WHERE o.site_name = d.site_name
                                      AND o.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) AS hours_weekly,
       (SELECT sum(o.g) FROM days o WHERE o.site_name = d.site_name
                                      AND o.date BETWEEN d.date - INTERVAL 6 DAY AND d.date) AS gbp_weekly,
       (SELECT sum(o.g) FROM days o WHERE o.site_name = d.site_name AND o.date <= d.date) AS gbp_cumulative
FROM days d
