, orphans AS (
    SELECT row_number() OVER () AS n, * FROM clean_comms
    WHERE job_id IS NULL OR job_id NOT IN (SELECT job_id FROM clean_jobs WHERE job_id IS NOT NULL)
),
fits AS (
    SELECT o.n, j.job_id, j.date_key, max(j.date_key) OVER (PARTITION BY o.n) AS latest
    FROM orphans o JOIN clean_jobs j
      ON j.customer_id = o.customer_id AND j.site_id = o.site_id AND j.date_key <= o.date_key
     AND (j.carrier_id = o.carrier_id OR j.carrier_id IS NULL OR o.carrier_id IS NULL)
     AND (j.product_id = o.product_id OR j.product_id IS NULL OR o.product_id IS NULL)
     AND j.duplicate_flag IS DISTINCT FROM 1
),
found AS (
    SELECT n, count(DISTINCT job_id) AS jobs, min(job_id) AS job_id FROM fits WHERE date_key = latest GROUP BY n
)
SELECT o.comm_id, o.job_id AS given_job_id,
       CASE WHEN f.jobs IS NULL THEN 'none' WHEN f.jobs = 1 THEN 'linked' ELSE 'ambiguous' END AS outcome,
       CASE WHEN f.jobs = 1 THEN f.job_id END AS linked_job_id
FROM orphans o LEFT JOIN found f ON f.n = o.n
