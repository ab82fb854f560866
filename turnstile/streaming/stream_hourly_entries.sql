SELECT date_trunc('hour', entered_at) AS hour_start, count(*) AS visit_count,
       count(*) - count(pass_id) AS without_pass
FROM visits
GROUP BY hour_start
