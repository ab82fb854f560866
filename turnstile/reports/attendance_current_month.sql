SELECT member_id, last_name || ' ' || first_name AS member_name,
       count(*) FILTER (strftime(entered_at, '%Y-%m') = '2025-02') AS visit_count,
       'February 2025' AS period
FROM members JOIN people USING (person_id) LEFT JOIN visits USING (member_id)
GROUP BY ALL
