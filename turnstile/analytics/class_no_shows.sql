SELECT s.session_id, class_type_id, session_date, count(DISTINCT e.member_id) AS booked,
       count(DISTINCT v.member_id) AS attended, booked - attended AS no_shows,
       no_shows / nullif(booked, 0) AS no_show_rate
FROM class_sessions s
LEFT JOIN enrollments e ON e.session_id = s.session_id AND lower(rtrim(status, ' ')) = 'activa'
LEFT JOIN visits v ON v.member_id = e.member_id AND entered_at::DATE = session_date
WHERE is_active AND session_date < DATE '2025-02-28'
GROUP BY s.session_id, class_type_id, session_date
