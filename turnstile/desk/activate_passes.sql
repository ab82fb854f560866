WITH judged AS (
    SELECT DISTINCT request_id, member_id, end_date, lower(rtrim(type_name, ' ')) AS type_key,
           CASE WHEN is_active IS NOT TRUE THEN 'MEMBER_NOT_ACTIVE'
                WHEN type_name IS NULL THEN 'UNKNOWN_PASS_TYPE'
                WHEN (start_date <= end_date) IS NOT TRUE THEN 'INVALID_DATES'
                WHEN start_date = end_date THEN 'SAME_DAY_RANGE'
                ELSE 'ACCEPTED' END AS status
    FROM desk_requests LEFT JOIN members USING (member_id) LEFT JOIN pass_types USING (type_id)
    WHERE kind = 'activate_pass'
), made AS (
    SELECT request_id,
           (SELECT coalesce(max(pass_id), 0) FROM passes)
               + row_number() OVER (ORDER BY request_id) AS pass_id,
           CASE type_key WHEN 'diario' THEN 1 WHEN 'ocho' THEN 8 END AS max_uses,
           request_id = max(request_id) OVER (PARTITION BY member_id)
               AND end_date >= DATE '2025-03-14' AS is_active
    FROM judged WHERE status = 'ACCEPTED'
)
SELECT request_id, member_id, status, pass_id, max_uses, is_active
FROM judged LEFT JOIN made USING (request_id)
