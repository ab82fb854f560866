WITH marked AS (
    SELECT *, (
        SELECT min(statement_id) FROM row_changes c
        WHERE kind = 'enrollment_delete' AND c.enrollment_id = enrollments.enrollment_id
    ) AS deleted_by
    FROM enrollments
)
SELECT session_id, count(deleted_by) AS deleted_count,
       count(enrollment_id) - count(deleted_by) AS kept_count,
       (s.capacity + count(DISTINCT deleted_by))::INT AS capacity,
       (s.capacity + count(deleted_by))::INT AS capacity_per_row
FROM class_sessions s LEFT JOIN marked USING (session_id)
GROUP BY session_id, s.capacity
