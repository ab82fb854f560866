WITH requests AS (
    SELECT DISTINCT request_id, member_id, coalesce(entered_at, requested_at)::DATE AS visit_date
    FROM desk_requests WHERE kind = 'check_in'
)
SELECT request_id, r.member_id, visit_date,
       count(pass_id) OVER (PARTITION BY request_id) AS candidate_count,
       pass_id, type_id, end_date, max_uses - uses AS remaining_uses
FROM requests r
LEFT JOIN passes p
       ON p.member_id = r.member_id AND is_active AND visit_date BETWEEN start_date AND end_date
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY end_date, pass_id) = 1
