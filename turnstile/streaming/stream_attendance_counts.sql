SELECT member_id, period, date_trunc(period, entered_at)::DATE AS period_start,
       count(*) AS visit_count, min(entered_at) AS first_visit, max(entered_at) AS last_visit
FROM (SELECT *, unnest(['day', 'month']) AS period FROM visits)
GROUP BY ALL
