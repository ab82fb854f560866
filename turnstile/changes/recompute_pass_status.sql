WITH updates AS (
    FROM row_changes SEMI JOIN passes USING (pass_id)
    WHERE kind = 'pass_update' AND end_date IS NOT NULL AND uses IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pass_id ORDER BY change_id DESC) = 1
)
SELECT pass_id, true AS updated, end_date, max_uses, uses,
       (uses >= max_uses) IS NOT TRUE AND end_date >= DATE '2025-03-14' AS is_active
FROM updates
UNION ALL
SELECT pass_id, false, end_date, max_uses, uses, is_active
FROM passes ANTI JOIN updates USING (pass_id)
