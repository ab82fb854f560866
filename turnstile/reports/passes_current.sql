SELECT pass_id, member_id, last_name || ' ' || first_name AS member_name, type_name AS pass_type,
       start_date, end_date, max_uses, uses, max_uses - uses AS remaining_uses
FROM passes
JOIN members USING (member_id) JOIN people USING (person_id) JOIN pass_types USING (type_id)
WHERE passes.is_active AND DATE '2025-02-28' BETWEEN start_date AND end_date
