WITH added AS (
    SELECT DISTINCT change_id, member_id, national_id
    FROM row_changes JOIN people USING (person_id)
    WHERE kind = 'member_insert' AND member_id IS NOT NULL
), everyone AS (
    SELECT member_id, national_id FROM added
    UNION
    SELECT member_id, national_id FROM members JOIN people USING (person_id)
)
SELECT added.*, count(DISTINCT other.member_id) AS other_members, min(other.member_id) AS first_other_id
FROM added JOIN everyone other
  ON lower(rtrim(other.national_id, ' ')) = lower(rtrim(added.national_id, ' '))
 AND other.member_id != added.member_id
GROUP BY ALL
