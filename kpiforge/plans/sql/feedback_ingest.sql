SELECT id, audit_id, rating,
       audit_id IS NOT NULL AND rating BETWEEN 1 AND 5 AS accepted,
       CASE WHEN audit_id IS NULL THEN 'missing_audit'
            WHEN NOT coalesce(rating BETWEEN 1 AND 5, false) THEN 'bad_rating' END AS reason,
       created_at
FROM feedback
