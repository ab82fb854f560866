SELECT pass_id, member_id, end_date,
       passes.is_active AND end_date >= DATE '2025-02-28' AS is_active,
       passes.is_active AND end_date < DATE '2025-02-28' AS expired_now
FROM passes
