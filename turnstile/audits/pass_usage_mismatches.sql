WITH counted AS (
    SELECT pass_id, passes.member_id, max_uses, uses, count(visit_id) AS visit_count
    FROM passes LEFT JOIN visits USING (pass_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN max_uses IS NULL THEN CASE WHEN uses != 0 THEN 'USES_ON_UNLIMITED' END
               WHEN uses > max_uses OR visit_count > max_uses THEN 'OVER_CAP'
               WHEN uses < visit_count THEN 'UNDERCOUNTED'
               WHEN uses > visit_count THEN 'OVERCOUNTED' END AS finding
FROM counted WHERE finding IS NOT NULL
