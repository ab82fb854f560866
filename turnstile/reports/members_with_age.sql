SELECT member_id, national_id, last_name, first_name, email,
       (2025 - year(birth_date) - (strftime(birth_date, '%m-%d') > '02-29')::INT)::INT AS age
FROM members JOIN people USING (person_id)
WHERE is_active
