WITH entries AS (
    SELECT DISTINCT change_id, pass_id, entered_at FROM row_changes
    WHERE kind = 'visit_insert' AND pass_id IS NOT NULL AND entered_at IS NOT NULL
), versions AS (
    FROM row_changes WHERE kind IN ('pass_insert', 'pass_update')
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '-infinity' AS changed_at FROM passes
)
SELECT e.*, v.change_id AS version_change_id, v.member_id AS owner_id, v.end_date, v.is_active,
       (v.is_active AND e.entered_at::DATE BETWEEN v.start_date AND v.end_date) IS TRUE AS was_valid
FROM entries e LEFT JOIN versions v ON v.pass_id = e.pass_id AND v.changed_at <= e.entered_at
QUALIFY row_number() OVER (PARTITION BY e.change_id ORDER BY v.changed_at DESC, v.change_id DESC) = 1
