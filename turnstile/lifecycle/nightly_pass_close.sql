WITH judged AS (
    SELECT pass_id, member_id,
           CASE WHEN end_date < DATE '2025-02-28' THEN 'EXPIRED'
                WHEN uses >= max_uses THEN 'USED_UP'
                WHEN NOT members.is_active THEN 'MEMBER_INACTIVE' END AS own_reason
    FROM passes LEFT JOIN members USING (member_id)
    WHERE passes.is_active
)
SELECT pass_id, member_id, coalesce(own_reason, 'SUPERSEDED') AS reason,
       CASE WHEN own_reason = 'EXPIRED' THEN 'VENCER' ELSE 'UPDATE' END AS action
FROM judged p
WHERE own_reason IS NOT NULL OR EXISTS (
    FROM judged newer
    WHERE newer.member_id = p.member_id AND newer.pass_id > p.pass_id AND newer.own_reason IS NULL
)
