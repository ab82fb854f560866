SELECT visit_id, member_id, entered_at, last_name || ' ' || first_name AS member_name
FROM visits JOIN members USING (member_id) JOIN people USING (person_id)
WHERE entered_at::DATE = DATE '2025-02-28'
