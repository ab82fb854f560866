WITH versions AS (
    FROM row_changes
    WHERE kind IN ('enrollment_insert', 'enrollment_update', 'enrollment_delete')
      AND enrollment_id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'stored' AS kind FROM enrollments
), seated AS (
    SELECT enrollment_id, session_id FROM versions
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY change_id DESC NULLS LAST) = 1
        AND kind != 'enrollment_delete' AND lower(rtrim(status, ' ')) = 'activa'
)
SELECT session_id, capacity, count(enrollment_id) AS enrolled, capacity - enrolled AS seats_left,
       enrolled >= capacity AS is_full
FROM class_sessions LEFT JOIN seated USING (session_id)
WHERE is_active
GROUP BY session_id, capacity
