WITH members AS (
    SELECT user_id,
        coalesce(first(movie_id ORDER BY timestamp_ms, movie_id) FILTER (
            event_day = cohort_date AND event_type = 'VIEW_STARTED' AND movie_id <> ''), '') AS first_title,
        bool_or(event_day = cohort_date + 1) AS d1, bool_or(event_day = cohort_date + 7) AS d7
    FROM {events} JOIN {user_days} USING (user_id, event_day)
    WHERE cohort_date + 7 <= DATE '2025-04-06'
    GROUP BY user_id
)
SELECT first_title, count(*) AS users, count(*) FILTER (d1) AS d1_users, count(*) FILTER (d7) AS d7_users,
    d1_users / users AS retention_d1, d7_users / users AS retention_d7
FROM members
GROUP BY first_title
