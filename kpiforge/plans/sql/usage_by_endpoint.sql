, log AS (
    SELECT request_id, r.requested_at, r.endpoint, r.method, r.role, r.status_code FROM (
        SELECT request_id,
               min({'requested_at': requested_at, 'endpoint': endpoint, 'method': method,
                    'role': coalesce(role, 'anonymous'), 'status_code': status_code}) AS r
        FROM api_requests WHERE NOT starts_with(endpoint, '/health') GROUP BY request_id)
)
SELECT endpoint, CAST(count(*) AS BIGINT) AS request_count FROM log GROUP BY endpoint
UNION ALL
SELECT NULL, CAST(count(*) AS BIGINT) FROM log
