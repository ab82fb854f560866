WITH versions AS (
    SELECT DISTINCT change_id,
           pass_id, member_id, type_id, start_date, end_date, max_uses, uses, is_active
    FROM row_changes
    WHERE kind IN ('pass_insert', 'pass_update') AND pass_id IS NOT NULL
    UNION ALL BY NAME
    FROM passes
), chained AS (
    SELECT *, to_json((member_id, type_id, start_date, end_date, max_uses, uses, is_active)) AS image,
           lag(image) OVER (PARTITION BY pass_id ORDER BY change_id NULLS FIRST) AS old_image
    FROM versions
), history AS (
    SELECT row_number() OVER (ORDER BY change_id) AS history_id, *,
           member_id NOT IN (SELECT member_id FROM members) AS no_member,
           type_id NOT IN (SELECT type_id FROM pass_types) AS no_type,
           pass_id NOT IN (
               SELECT pass_id FROM passes
               UNION SELECT pass_id FROM row_changes WHERE kind = 'pass_insert' AND pass_id IS NOT NULL
           ) AS no_pass
    FROM chained
    WHERE change_id IS NOT NULL AND image IS DISTINCT FROM old_image
)
SELECT 'pass_history' AS table_name, rule, column_names, history_id AS row_key
FROM history, LATERAL (
    VALUES ('NOT_NULL', 'member_id', member_id IS NULL), ('NOT_NULL', 'type_id', type_id IS NULL),
           ('NOT_NULL', 'start_date', start_date IS NULL), ('NOT_NULL', 'end_date', end_date IS NULL),
           ('NOT_NULL', 'uses', uses IS NULL), ('NOT_NULL', 'is_active', is_active IS NULL),
           ('FOREIGN_KEY', 'member_id', no_member), ('FOREIGN_KEY', 'type_id', no_type),
           ('FOREIGN_KEY', 'pass_id', no_pass)
) AS checks (rule, column_names, broken)
WHERE broken
