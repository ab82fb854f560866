SELECT s.session_id, class_name, last_name || ' ' || first_name AS instructor_name,
       session_date, start_time, end_time, capacity,
       count(enrollment_id) AS enrolled, capacity - count(enrollment_id) AS seats_left
FROM class_sessions s
JOIN class_types USING (class_type_id)
LEFT JOIN (FROM instructors JOIN people USING (person_id)) USING (instructor_id)
LEFT JOIN (FROM enrollments WHERE lower(rtrim(status, ' ')) = 'activa') USING (session_id)
WHERE s.is_active
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING seats_left > 0
ORDER BY session_date, start_time, s.session_id
