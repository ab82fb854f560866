WITH holders AS (
    SELECT *, (
        SELECT max(entered_at) FROM visits v
        WHERE v.member_id = passes.member_id AND entered_at::DATE <= DATE '2025-02-28'
    ) AS last_visit
    FROM passes
    WHERE is_active AND DATE '2025-02-28' BETWEEN start_date AND end_date
      AND (max_uses IS NULL OR max_uses > uses)
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY end_date, pass_id) = 1
)
SELECT member_id, email, pass_id, last_visit,
       (DATE '2025-02-28' - coalesce(last_visit::DATE, start_date))::INT AS idle_days,
       (end_date - DATE '2025-02-28')::INT AS days_left
FROM holders JOIN members USING (member_id)
WHERE members.is_active AND idle_days >= 14
