WITH entries AS (
    SELECT *, entered_at::DATE AS day, isodow(entered_at) AS weekday, hour(entered_at) AS hour,
           count(*) OVER (PARTITION BY date_trunc('hour', entered_at)) AS that_hour
    FROM visits
)
SELECT (slot // 24 + 1)::INT AS day_of_week, (slot % 24)::INT AS hour_of_day,
       count(visit_id) AS visit_count, count(DISTINCT member_id) AS member_count,
       coalesce(max(that_hour), 0) AS peak_visits, first(day ORDER BY that_hour DESC, day) AS peak_date
FROM range(168) week(slot) LEFT JOIN entries ON slot = (weekday - 1) * 24 + hour
GROUP BY slot
