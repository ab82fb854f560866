WITH orphans(table_name, column_names, row_key) AS (
    SELECT 'members', 'person_id', member_id FROM members ANTI JOIN people USING (person_id)
    UNION ALL SELECT 'instructors', 'person_id', instructor_id
              FROM instructors ANTI JOIN people USING (person_id)
    UNION ALL SELECT 'passes', 'member_id', pass_id FROM passes ANTI JOIN members USING (member_id)
    UNION ALL SELECT 'passes', 'type_id', pass_id FROM passes ANTI JOIN pass_types USING (type_id)
    UNION ALL SELECT 'class_sessions', 'class_type_id', session_id
              FROM class_sessions ANTI JOIN class_types USING (class_type_id)
    UNION ALL SELECT 'class_sessions', 'instructor_id', session_id
              FROM class_sessions ANTI JOIN instructors USING (instructor_id)
              WHERE instructor_id IS NOT NULL
    UNION ALL SELECT 'enrollments', 'member_id', enrollment_id
              FROM enrollments ANTI JOIN members USING (member_id)
    UNION ALL SELECT 'enrollments', 'session_id', enrollment_id
              FROM enrollments ANTI JOIN class_sessions USING (session_id)
    UNION ALL SELECT 'visits', 'member_id', visit_id FROM visits ANTI JOIN members USING (member_id)
    UNION ALL SELECT 'visits', 'pass_id', visit_id FROM visits ANTI JOIN passes USING (pass_id)
              WHERE pass_id IS NOT NULL
)
SELECT table_name, 'FOREIGN_KEY' AS rule, column_names, row_key FROM orphans
