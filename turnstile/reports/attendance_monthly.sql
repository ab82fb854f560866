WITH january AS (FROM visits WHERE strftime(entered_at, '%Y-%m') = '2025-01')
SELECT member_id, last_name || ' ' || first_name AS member_name, count(visit_id) AS visit_count,
       min(entered_at) AS first_visit, max(entered_at) AS last_visit
FROM members JOIN people USING (person_id) LEFT JOIN january USING (member_id)
GROUP BY ALL
ORDER BY visit_count DESC, member_id
