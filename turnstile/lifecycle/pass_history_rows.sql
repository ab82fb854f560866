WITH versions AS (
    SELECT DISTINCT change_id, changed_at,
           pass_id, member_id, type_id, start_date, end_date, max_uses, uses, is_active
    FROM row_changes
    WHERE kind IN ('pass_insert', 'pass_update') AND pass_id IS NOT NULL
    UNION ALL BY NAME
    FROM passes
), chained AS (
    SELECT *, to_json((member_id, type_id, start_date, end_date, max_uses, uses, is_active)) AS image,
           lag(image) OVER w AS old_image, lag(is_active) OVER w AS was_active
    FROM versions
    WINDOW w AS (PARTITION BY pass_id ORDER BY change_id NULLS FIRST)
)
SELECT row_number() OVER (ORDER BY change_id) AS history_id, change_id,
       pass_id, member_id, type_id, start_date, end_date, max_uses, uses, is_active,
       CASE WHEN old_image IS NULL THEN 'INSERT'
            WHEN was_active AND NOT is_active AND end_date < changed_at::DATE THEN 'VENCER'
            ELSE 'UPDATE' END AS action,
       changed_at AS event_at
FROM chained
WHERE change_id IS NOT NULL AND image IS DISTINCT FROM old_image
