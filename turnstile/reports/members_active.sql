SELECT member_id, national_id, last_name, first_name, email
FROM members JOIN people USING (person_id)
WHERE is_active
