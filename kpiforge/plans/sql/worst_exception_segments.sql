, groups AS (
    SELECT sp.date, s.site_name, p.product_family, count(DISTINCT j.job_id) AS jobs,
           count(DISTINCT i.incident_id) AS incidents
    FROM clean_jobs j
    JOIN spine sp ON sp.date_key = j.date_key
    JOIN dim_site s ON s.site_id = j.site_id
    JOIN dim_product p ON p.product_id = j.product_id
    LEFT JOIN clean_incidents i ON i.job_id = j.job_id
    GROUP BY 1, 2, 3
)
SELECT date, rank, site_name, product_family, exception_rate_pct, jobs FROM (
    SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY 100.0 * incidents / jobs DESC,
                                         site_name, product_family) AS INTEGER) AS rank,
           site_name, product_family, 100.0 * incidents / jobs AS exception_rate_pct,
           CAST(jobs AS BIGINT) AS jobs
    FROM groups) WHERE rank <= 10
