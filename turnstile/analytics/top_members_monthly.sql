WITH days AS (
    SELECT member_id, date_trunc('month', entered_at)::DATE AS month_start, entered_at::DATE AS day,
           day - dense_rank() OVER (PARTITION BY member_id ORDER BY entered_at::DATE)::INT AS streak
    FROM visits
), streaks AS (
    SELECT member_id, month_start, streak, count(DISTINCT day) AS days, count(*) AS visits
    FROM days GROUP BY ALL
), months AS (
    SELECT member_id, month_start, sum(days)::BIGINT AS visit_days,
           sum(visits)::BIGINT AS visit_count, max(days) AS longest_streak
    FROM streaks GROUP BY ALL
)
SELECT month_start,
       row_number() OVER (
           PARTITION BY month_start ORDER BY visit_days DESC, longest_streak DESC, member_id
       )::INT AS place,
       member_id, last_name || ' ' || first_name AS member_name, visit_days, visit_count, longest_streak
FROM months JOIN members USING (member_id) JOIN people USING (person_id)
QUALIFY place <= 10
