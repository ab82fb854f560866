WITH sound AS (
    FROM passes WHERE start_date <= end_date
), starts AS (
    SELECT DISTINCT member_id, start_date AS spell_start FROM sound p
    WHERE NOT EXISTS (
        FROM sound q
        WHERE q.member_id = p.member_id AND p.start_date - 1 BETWEEN q.start_date AND q.end_date
    )
), spells AS (
    SELECT sound.member_id, spell_start, max(end_date) AS spell_end, count(*) AS pass_count
    FROM sound ASOF JOIN starts ON starts.member_id = sound.member_id AND start_date >= spell_start
    GROUP BY ALL
)
SELECT member_id, (row_number() OVER w)::INT AS spell_number, spell_start, spell_end, pass_count,
       (spell_start - lag(spell_end) OVER w - 1)::INT AS gap_days
FROM spells
WINDOW w AS (PARTITION BY member_id ORDER BY spell_start)
