SELECT change_id, statement_id, pass_id, start_date, end_date,
       if(start_date = end_date, 'SAME_DAY_RANGE', 'INVALID_DATES') AS reason,
       count(*) OVER (PARTITION BY statement_id) AS statement_rows
FROM (SELECT DISTINCT * FROM row_changes WHERE kind IN ('pass_insert', 'pass_update'))
QUALIFY end_date <= start_date
