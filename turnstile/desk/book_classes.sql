WITH bookings AS (
    SELECT DISTINCT change_id, member_id, session_id FROM row_changes WHERE kind = 'enrollment_insert'
), seats AS (
    SELECT session_id, capacity - count(*) FILTER (lower(rtrim(status, ' ')) = 'activa') AS free
    FROM class_sessions LEFT JOIN enrollments USING (session_id)
    WHERE is_active
    GROUP BY session_id, capacity
), checked AS (
    SELECT b.*, free, min(change_id) OVER (PARTITION BY member_id, session_id) AS first_try,
           CASE WHEN NOT EXISTS (FROM members m WHERE m.member_id = b.member_id) THEN 'UNKNOWN_MEMBER'
                WHEN free IS NULL THEN 'SESSION_UNAVAILABLE'
                WHEN EXISTS (
                    FROM enrollments e WHERE e.member_id = b.member_id AND e.session_id = b.session_id
                ) THEN 'ALREADY_ENROLLED' END AS refusal
    FROM bookings b LEFT JOIN seats USING (session_id)
), queued AS (
    SELECT *, dense_rank() OVER (PARTITION BY session_id, refusal ORDER BY first_try) AS place
    FROM checked
)
SELECT change_id, member_id, session_id,
       CASE WHEN refusal IS NOT NULL THEN refusal
            WHEN place > free THEN 'CLASS_FULL'
            WHEN change_id > first_try THEN 'ALREADY_ENROLLED'
            ELSE 'ACCEPTED' END AS outcome,
       CASE WHEN outcome = 'ACCEPTED' THEN free - place END AS seats_left
FROM queued
