WITH keys(table_name, rule, column_names, row_key, value) AS (
    SELECT 'people', 'UNIQUE', 'national_id', person_id, national_id FROM people
    UNION ALL SELECT 'members', 'UNIQUE', 'email', member_id, email FROM members
    UNION ALL SELECT 'pass_types', 'UNIQUE', 'type_name', type_id, type_name FROM pass_types
    UNION ALL SELECT 'class_types', 'UNIQUE', 'class_name', class_type_id, class_name FROM class_types
    UNION ALL SELECT 'enrollments', 'UNIQUE', 'member_id,session_id', enrollment_id,
                     member_id || ',' || session_id FROM enrollments
), ids(table_name, column_names, row_key) AS (
    SELECT 'people', 'person_id', person_id FROM people
    UNION ALL SELECT 'members', 'member_id', member_id FROM members
    UNION ALL SELECT 'instructors', 'instructor_id', instructor_id FROM instructors
    UNION ALL SELECT 'pass_types', 'type_id', type_id FROM pass_types
    UNION ALL SELECT 'passes', 'pass_id', pass_id FROM passes
    UNION ALL SELECT 'class_types', 'class_type_id', class_type_id FROM class_types
    UNION ALL SELECT 'class_sessions', 'session_id', session_id FROM class_sessions
    UNION ALL SELECT 'enrollments', 'enrollment_id', enrollment_id FROM enrollments
    UNION ALL SELECT 'visits', 'visit_id', visit_id FROM visits
)
SELECT table_name, rule, column_names, row_key FROM keys
QUALIFY count(*) OVER (PARTITION BY table_name, lower(rtrim(value, ' '))) > 1
UNION ALL
SELECT table_name, 'PRIMARY_KEY', column_names, row_key FROM ids GROUP BY ALL HAVING count(*) > 1
