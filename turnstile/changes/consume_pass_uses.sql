WITH counted AS (
    SELECT *, (
        SELECT count(DISTINCT change_id) FROM row_changes c
        WHERE kind = 'visit_insert' AND c.pass_id = passes.pass_id
    ) AS new_visits
    FROM passes
)
SELECT pass_id, new_visits, max_uses,
       (p.uses + if(max_uses IS NULL, 0, new_visits))::INT AS uses,
       p.is_active AND (new_visits > 0 AND p.uses + new_visits >= max_uses) IS NOT TRUE AS is_active
FROM counted p
