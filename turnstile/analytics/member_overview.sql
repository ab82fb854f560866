WITH held AS (
    FROM passes WHERE is_active AND DATE '2025-02-28' BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY end_date, pass_id) = 1
)
SELECT m.member_id, last_name || ' ' || first_name AS member_name, m.is_active,
       (SELECT count(*) FROM passes p WHERE p.member_id = m.member_id) AS pass_count,
       (SELECT coalesce(sum(price), 0)::DECIMAL(20, 2) FROM passes p JOIN pass_types USING (type_id)
        WHERE p.member_id = m.member_id) AS total_spent,
       held.pass_id AS current_pass_id, held.max_uses - held.uses AS remaining_uses,
       (SELECT count(*) FROM visits v WHERE v.member_id = m.member_id) AS visit_count,
       (SELECT max(entered_at) FROM visits v WHERE v.member_id = m.member_id) AS last_visit,
       (SELECT count(DISTINCT session_id) FROM enrollments e JOIN class_sessions s USING (session_id)
        WHERE e.member_id = m.member_id AND lower(rtrim(status, ' ')) = 'activa'
          AND s.is_active AND session_date > DATE '2025-02-28') AS coming_classes
FROM members m LEFT JOIN people USING (person_id) LEFT JOIN held USING (member_id)
