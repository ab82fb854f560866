WITH sessions AS (
    SELECT session_id, class_type_id, instructor_id, capacity,
           count(*) FILTER (lower(rtrim(status, ' ')) = 'activa') AS enrolled
    FROM class_sessions LEFT JOIN enrollments USING (session_id)
    WHERE is_active AND capacity > 0
    GROUP BY ALL
)
SELECT class_type_id, instructor_id, count(*) AS session_count, sum(capacity)::BIGINT AS seats,
       sum(enrolled)::BIGINT AS booked, count(*) FILTER (enrolled >= capacity) AS full_sessions,
       count(*) FILTER (enrolled = 0) AS empty_sessions, booked / seats AS fill_rate
FROM sessions
GROUP BY class_type_id, instructor_id
