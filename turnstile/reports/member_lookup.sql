SELECT member_id, national_id, last_name || ' ' || first_name AS member_name, email,
       CASE WHEN is_active THEN 'Activo' ELSE 'Inactivo' END AS status
FROM members JOIN people USING (person_id)
WHERE lower(rtrim(national_id, ' ')) IN (
    SELECT lower(rtrim(left(national_id, 8), ' ')) FROM desk_requests WHERE kind = 'lookup'
)
