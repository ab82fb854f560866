SELECT session_id, class_name, capacity,
       count(enrollment_id) AS enrolled, capacity - count(enrollment_id) AS seats_left,
       CASE WHEN regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN session_date + start_time::TIME END AS starts_at
FROM class_sessions JOIN class_types USING (class_type_id) LEFT JOIN enrollments USING (session_id)
GROUP BY session_id, class_name, capacity, session_date, start_time
HAVING seats_left > 0
ORDER BY starts_at NULLS FIRST, session_id
