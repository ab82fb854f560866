WITH settings AS (
    SELECT member_id, statement_id, arg_max(c.is_active, change_id) AS state, m.is_active AS stored
    FROM row_changes c JOIN members m USING (member_id)
    WHERE kind = 'member_update' AND c.is_active IS NOT NULL
    GROUP BY ALL
), firing AS (
    SELECT statement_id FROM settings
    QUALIFY NOT state AND lag(state, 1, stored) OVER (PARTITION BY member_id ORDER BY statement_id)
), closings AS (
    SELECT member_id, min(statement_id) AS statement_id
    FROM settings SEMI JOIN firing USING (statement_id)
    WHERE NOT state
    GROUP BY member_id
)
SELECT pass_id, member_id, passes.is_active AND statement_id IS NULL AS is_active,
       CASE WHEN passes.is_active THEN statement_id END AS closed_by
FROM passes LEFT JOIN closings USING (member_id)
