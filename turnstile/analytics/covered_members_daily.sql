WITH came AS (
    SELECT DISTINCT member_id, entered_at::DATE AS calendar_day, true AS came FROM visits
), calendar AS (
    SELECT unnest(generate_series(min(calendar_day), max(calendar_day), INTERVAL 1 DAY))::DATE
           AS calendar_day
    FROM came
), covered AS (
    SELECT member_id, calendar_day, count(*) AS held
    FROM calendar JOIN passes ON calendar_day BETWEEN start_date AND end_date
    GROUP BY ALL
)
SELECT calendar_day, coalesce(sum(held), 0)::BIGINT AS pass_count, count(held) AS covered_members,
       count(held) FILTER (came) AS covered_visitors,
       count(came) FILTER (held IS NULL) AS uncovered_visitors
FROM calendar
LEFT JOIN (FROM covered FULL JOIN came USING (member_id, calendar_day)) USING (calendar_day)
GROUP BY calendar_day
