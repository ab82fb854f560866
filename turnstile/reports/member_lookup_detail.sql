SELECT member_id, last_name, first_name, national_id, is_active, created_at, notes
FROM members JOIN people USING (person_id)
WHERE lower(rtrim(national_id, ' ')) IN (
    SELECT lower(rtrim(left(national_id, 8), ' ')) FROM desk_requests WHERE kind = 'lookup'
)
