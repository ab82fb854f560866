WITH firsts AS (
    FROM enrollments WHERE lower(rtrim(status, ' ')) = 'activa'
    QUALIFY row_number() OVER (PARTITION BY session_id, member_id ORDER BY created_at, enrollment_id) = 1
)
SELECT enrollment_id, session_id, member_id, created_at,
       (row_number() OVER (PARTITION BY session_id ORDER BY created_at, enrollment_id)
           - greatest(capacity, 0))::INT AS wait_position
FROM firsts JOIN class_sessions USING (session_id)
WHERE is_active
QUALIFY wait_position > 0
