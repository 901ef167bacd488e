WITH streaks AS (
    SELECT user_id, count(*) AS days
    FROM (
        SELECT user_id,
            event_day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY event_day) AS INT) AS streak
        FROM {user_days}
    )
    GROUP BY user_id, streak
), devices AS (
    SELECT user_id, device_type AS main_device FROM raw_events GROUP BY user_id, device_type
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, device_type) = 1
)
SELECT user_id, min(event_day) AS first_day, max(event_day) AS last_day,
    count(DISTINCT event_day) AS active_days, longest_streak,
    count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
    count(*) FILTER (event_type = 'VIEW_FINISHED') AS finishes,
    count(*) FILTER (event_type = 'LIKED') AS likes,
    count(*) FILTER (event_type = 'SEARCHED') AS searches,
    count(DISTINCT movie_id) FILTER (event_type = 'VIEW_STARTED' AND movie_id <> '') AS titles,
    coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time,
    main_device
FROM {events}
JOIN (SELECT user_id, max(days) AS longest_streak FROM streaks GROUP BY user_id) USING (user_id)
JOIN devices USING (user_id)
WHERE user_id <> ''
GROUP BY user_id, longest_streak, main_device
