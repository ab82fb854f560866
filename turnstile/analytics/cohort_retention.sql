WITH came AS (
    SELECT DISTINCT member_id, date_trunc('month', entered_at)::DATE AS month_start FROM visits
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM came
), cohorts AS (
    SELECT member_id, date_trunc('month', created_at)::DATE AS cohort_month FROM members
)
SELECT cohort_month, month_start, date_diff('month', cohort_month, month_start)::INT AS months_since,
       count(*) AS cohort_size, count(came.member_id) AS attending,
       count(came.member_id) / count(*) AS retention
FROM cohorts JOIN months ON month_start >= cohort_month LEFT JOIN came USING (member_id, month_start)
GROUP BY cohort_month, month_start
