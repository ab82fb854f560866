WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), split AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT s.page_id, s.host, s.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM split s
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || s.host, '.' || r.host) AND starts_with(s.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
