WITH timed AS MATERIALIZED (
    SELECT session_id, instructor_id, session_date + start_time::TIME AS starts,
           session_date + (end_time < start_time)::INT + end_time::TIME AS ends
    FROM class_sessions
    WHERE is_active AND start_time != end_time
      AND regexp_full_match(start_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND regexp_full_match(end_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT a.session_id, b.session_id AS other_session_id, instructor_id,
       greatest(a.starts, b.starts) AS overlap_start,
       date_diff('second', overlap_start, least(a.ends, b.ends)) AS overlap_seconds
FROM timed a JOIN timed b USING (instructor_id)
WHERE a.session_id < b.session_id AND a.starts < b.ends AND b.starts < a.ends
