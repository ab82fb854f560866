WITH every_visit AS (
    SELECT DISTINCT change_id, member_id, entered_at FROM row_changes
    WHERE kind = 'visit_insert' AND member_id IS NOT NULL AND entered_at IS NOT NULL
    UNION ALL
    SELECT NULL, member_id, entered_at FROM visits
)
SELECT member_id, date_trunc('month', entered_at)::DATE AS month_start, count(*) AS visit_count,
       count(change_id) AS new_visits, min(entered_at) AS first_visit, max(entered_at) AS last_visit
FROM every_visit
GROUP BY ALL
