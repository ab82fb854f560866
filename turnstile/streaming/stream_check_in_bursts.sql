WITH calls AS (
    SELECT DISTINCT request_id, member_id, requested_at
    FROM desk_requests WHERE kind = 'check_in' AND member_id IS NOT NULL
), gaps AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY member_id ORDER BY requested_at) AS gap
    FROM calls
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 60 SECOND)
                  OVER (PARTITION BY member_id ORDER BY requested_at) AS burst
    FROM gaps
)
SELECT member_id, min(requested_at) AS burst_start, max(requested_at) AS burst_end, count(*) AS attempts
FROM numbered
GROUP BY member_id, burst
HAVING attempts >= 3
