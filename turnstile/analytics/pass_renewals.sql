WITH followed AS (
    SELECT p.end_date, p.type_id, later.start_date <= p.end_date + 14 AS is_renewed,
           later.type_id != p.type_id AS other_type
    FROM passes p
    LEFT JOIN passes later ON later.member_id = p.member_id AND later.start_date > p.start_date
    WHERE p.end_date + 14 < DATE '2025-02-28'
    QUALIFY row_number() OVER (PARTITION BY p.pass_id ORDER BY later.start_date, later.pass_id) = 1
)
SELECT date_trunc('month', end_date)::DATE AS month_start, type_id, count(*) AS ended,
       count(*) FILTER (is_renewed) AS renewed, count(*) FILTER (is_renewed AND other_type) AS switched,
       renewed / ended AS renewal_rate
FROM followed
GROUP BY month_start, type_id
