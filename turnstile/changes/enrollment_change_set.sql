WITH last_changes AS (
    FROM row_changes
    WHERE kind IN ('enrollment_insert', 'enrollment_update', 'enrollment_delete')
      AND enrollment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY enrollment_id ORDER BY change_id DESC) = 1
), afterwards AS (
    SELECT enrollment_id, member_id, session_id, status
    FROM enrollments ANTI JOIN last_changes USING (enrollment_id)
    UNION ALL
    SELECT enrollment_id, member_id, session_id, status
    FROM last_changes WHERE kind != 'enrollment_delete'
)
SELECT enrollment_id,
       CASE WHEN o.enrollment_id IS NULL THEN 'INSERT'
            WHEN n.enrollment_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       o.member_id AS old_member_id, o.session_id AS old_session_id, o.status AS old_status,
       n.member_id AS new_member_id, n.session_id AS new_session_id, n.status AS new_status
FROM enrollments o FULL JOIN afterwards n USING (enrollment_id)
WHERE op != 'UPDATE' OR o.member_id IS DISTINCT FROM n.member_id
   OR o.session_id IS DISTINCT FROM n.session_id OR o.status IS DISTINCT FROM n.status
