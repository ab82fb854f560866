WITH added AS (
    FROM row_changes
    WHERE kind = 'pass_insert'
      AND pass_id IS NOT NULL AND member_id IS NOT NULL AND is_active IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pass_id ORDER BY change_id DESC) = 1
), kept AS (
    SELECT *, member_id IN (SELECT member_id FROM added) AS replaced
    FROM passes ANTI JOIN added USING (pass_id)
)
SELECT pass_id, member_id, true AS is_new, is_active, false AS superseded FROM added
UNION ALL
SELECT pass_id, member_id, false, is_active AND NOT replaced, is_active AND replaced FROM kept
