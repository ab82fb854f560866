WITH days AS (
    SELECT DISTINCT member_id, entered_at::DATE AS day,
           min(entered_at::DATE) OVER (PARTITION BY member_id) AS first_day
    FROM visits
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_day FROM days
)
SELECT calendar_day,
       count(DISTINCT member_id) FILTER (day = calendar_day) AS active_1d,
       count(DISTINCT member_id) FILTER (day > calendar_day - 7) AS active_7d,
       count(DISTINCT member_id) AS active_30d,
       count(DISTINCT member_id) FILTER (first_day = calendar_day) AS first_timers
FROM calendar LEFT JOIN days ON day BETWEEN calendar_day - 29 AND calendar_day
GROUP BY calendar_day
