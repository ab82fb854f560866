WITH texts(table_name, column_names, row_key, value, width) AS (
    SELECT 'people', 'national_id', person_id, national_id, 8 FROM people
    UNION ALL SELECT 'people', 'last_name', person_id, last_name, 100 FROM people
    UNION ALL SELECT 'people', 'first_name', person_id, first_name, 100 FROM people
    UNION ALL SELECT 'members', 'email', member_id, email, 150 FROM members
    UNION ALL SELECT 'instructors', 'specialty', instructor_id, specialty, 100 FROM instructors
    UNION ALL SELECT 'pass_types', 'type_name', type_id, type_name, 100 FROM pass_types
    UNION ALL SELECT 'class_types', 'class_name', class_type_id, class_name, 100 FROM class_types
    UNION ALL SELECT 'class_types', 'description', class_type_id, description, 200 FROM class_types
)
SELECT table_name, 'WIDTH' AS rule, column_names, row_key
FROM texts WHERE length(rtrim(value, ' ')) > width
UNION ALL
SELECT 'class_sessions', 'CHECK', 'capacity', session_id FROM class_sessions WHERE capacity <= 0
UNION ALL
SELECT 'class_sessions', 'TYPE', name, session_id
FROM (UNPIVOT class_sessions ON start_time, end_time)
WHERE NOT regexp_full_match(value, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
