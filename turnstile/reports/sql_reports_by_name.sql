SELECT type_id,
       (2025 - year(birth_date) - (strftime(birth_date, '%m-%d') > '02-29')::INT)::INT AS age,
       type_name AS pass_type, count(*) AS pass_count,
       sum(max_uses - uses)::BIGINT AS remaining_uses
FROM passes
JOIN members USING (member_id) JOIN people USING (person_id) JOIN pass_types USING (type_id)
WHERE passes.is_active AND DATE '2025-02-28' BETWEEN start_date AND end_date
GROUP BY ALL
