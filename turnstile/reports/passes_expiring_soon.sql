SELECT pass_id, member_id, last_name || ', ' || first_name AS member_name, type_name AS pass_type,
       end_date, (end_date - DATE '2025-02-28')::INT AS days_left
FROM passes
JOIN members USING (member_id) JOIN people USING (person_id) JOIN pass_types USING (type_id)
WHERE passes.is_active AND days_left BETWEEN 0 AND 7
