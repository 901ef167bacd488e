WITH RECURSIVE people AS (
    SELECT * FROM {events} WHERE user_id NOT IN ('', 'guest')
), seats AS (
    SELECT DISTINCT user_id, session_id FROM people WHERE session_id <> ''
), links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM seats AS a JOIN seats AS b USING (session_id)
), reached(user_id, other) AS (
    SELECT DISTINCT user_id, user_id FROM people
    UNION
    SELECT reached.user_id, links.other FROM reached JOIN links ON links.user_id = reached.other
)
SELECT reached.user_id, min(other) AS group_id, count(*) AS group_size, min(first_day) AS group_first_day
FROM reached
JOIN (SELECT user_id AS other, min(event_day) AS first_day FROM people GROUP BY ALL) USING (other)
GROUP BY reached.user_id
