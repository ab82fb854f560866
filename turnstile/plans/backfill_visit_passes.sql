SELECT visit_id, v.member_id, entered_at, count(p.pass_id) AS candidate_count,
       first(p.pass_id ORDER BY end_date, p.pass_id) AS pass_id
FROM visits v
LEFT JOIN passes p ON p.member_id = v.member_id AND entered_at::DATE BETWEEN start_date AND end_date
WHERE v.pass_id IS NULL
GROUP BY visit_id, v.member_id, entered_at
