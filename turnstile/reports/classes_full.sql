SELECT s.session_id, class_name, session_date, start_time, end_time, capacity,
       count(*) FILTER (lower(rtrim(status, ' ')) = 'activa') AS enrolled
FROM class_sessions s
JOIN class_types USING (class_type_id) LEFT JOIN enrollments USING (session_id)
WHERE s.is_active
GROUP BY ALL
HAVING enrolled >= capacity
