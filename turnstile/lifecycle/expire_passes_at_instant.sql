SELECT pass_id, member_id, end_date,
       passes.is_active AND end_date::TIMESTAMP >= TIMESTAMP '2025-02-28 12:00:00' AS is_active,
       passes.is_active AND end_date::TIMESTAMP < TIMESTAMP '2025-02-28 12:00:00' AS expired_now
FROM passes
