SELECT a.pass_id, b.pass_id AS other_pass_id, member_id,
       greatest(a.start_date, b.start_date) AS overlap_start,
       least(a.end_date, b.end_date) AS overlap_end,
       (overlap_end - overlap_start + 1)::INT AS overlap_days
FROM passes a JOIN passes b USING (member_id)
WHERE a.is_active AND b.is_active AND a.pass_id < b.pass_id AND overlap_days > 0
