SELECT CASE WHEN month_start IS NULL THEN if(type_id IS NULL, 'total', 'type')
            ELSE if(type_id IS NULL, 'month', 'month_type') END AS grain,
       month_start, type_id, count(*) AS passes_sold, count(DISTINCT member_id) AS buyers,
       sum(price)::DECIMAL(20, 2) AS revenue
FROM (
    SELECT *, date_trunc('month', start_date)::DATE AS month_start
    FROM passes JOIN pass_types USING (type_id)
)
GROUP BY CUBE (month_start, type_id)
HAVING count(*) > 0
