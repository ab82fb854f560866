WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pass_id ORDER BY entered_at, visit_id) AS use_number,
           row_number() OVER (
               PARTITION BY pass_id, entered_at::DATE ORDER BY entered_at, visit_id
           ) AS number_that_day
    FROM visits WHERE pass_id IS NOT NULL
)
SELECT visit_id, v.member_id, v.pass_id, use_number,
       CASE WHEN p.pass_id IS NULL THEN 'UNKNOWN_PASS'
            WHEN p.member_id != v.member_id THEN 'OTHER_MEMBER'
            WHEN entered_at::DATE NOT BETWEEN start_date AND end_date THEN 'OUTSIDE_DATES'
            WHEN use_number > max_uses THEN 'OVER_CAP'
            WHEN number_that_day > 1 THEN 'DUPLICATE_DAY' END AS finding
FROM numbered v LEFT JOIN passes p ON p.pass_id = v.pass_id
WHERE finding IS NOT NULL
