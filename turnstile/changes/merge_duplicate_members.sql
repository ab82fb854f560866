WITH keyed AS (
    SELECT member_id, is_active,
           coalesce('id ' || nullif(lower(rtrim(national_id, ' ')), ''), 'alone ' || member_id) AS key
    FROM members LEFT JOIN people USING (person_id)
), grouped AS (
    SELECT member_id, min(member_id) OVER w AS kept_id, bool_or(is_active) OVER w AS any_active,
           count(*) OVER w AS size
    FROM keyed
    WINDOW w AS (PARTITION BY key)
), seats AS (
    SELECT member_id, kept_id, size > 1 AND row_number() OVER (
               PARTITION BY kept_id, session_id
               ORDER BY lower(rtrim(status, ' ')) IS DISTINCT FROM 'activa', enrollment_id
           ) > 1 AS dropped
    FROM enrollments JOIN grouped USING (member_id)
)
SELECT member_id, kept_id, CASE WHEN member_id = kept_id THEN any_active END AS is_active,
       (SELECT count(*) FROM passes JOIN grouped o USING (member_id)
        WHERE o.kept_id = g.member_id) AS pass_count,
       (SELECT count(*) FROM visits JOIN grouped o USING (member_id)
        WHERE o.kept_id = g.member_id) AS visit_count,
       (SELECT count(*) FROM seats s WHERE s.kept_id = g.member_id AND NOT dropped) AS enrollment_count,
       (SELECT count(*) FROM seats s WHERE s.member_id = g.member_id AND dropped) AS dropped_enrollments
FROM grouped g
