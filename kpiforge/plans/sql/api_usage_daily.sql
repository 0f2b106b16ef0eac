, log AS (
    SELECT request_id, r.requested_at, r.endpoint, r.method, r.role, r.status_code FROM (
        SELECT request_id,
               min({'requested_at': requested_at, 'endpoint': endpoint, 'method': method,
                    'role': coalesce(role, 'anonymous'), 'status_code': status_code}) AS r
        FROM api_requests WHERE NOT starts_with(endpoint, '/health') GROUP BY request_id)
)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS date, endpoint, method, role,
       CAST(count(*) AS BIGINT) AS request_count, avg(status_code) AS avg_status_code
FROM log GROUP BY 1, 2, 3, 4
