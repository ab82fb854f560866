WITH added AS (
    SELECT DISTINCT change_id, pass_id, entered_at::DATE AS visit_date
    FROM row_changes WHERE kind = 'visit_insert'
), counted AS (
    SELECT *,
           (SELECT count(*) FROM visits v
            WHERE v.pass_id = a.pass_id AND v.entered_at::DATE = a.visit_date) AS stored_visits,
           (SELECT count(*) FROM added b
            WHERE b.pass_id = a.pass_id AND b.visit_date = a.visit_date
              AND b.change_id != a.change_id) AS other_new_visits
    FROM added a
)
FROM counted WHERE stored_visits + other_new_visits > 0
