WITH starts AS (
    SELECT * FROM {events}
    WHERE event_type = 'VIEW_STARTED' AND user_id <> '' AND session_id <> '' AND movie_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY user_id, session_id, movie_id ORDER BY timestamp_ms, device_type) = 1
), finishes AS (
    SELECT *, (
        SELECT min(timestamp_ms) FROM raw_events AS f
        WHERE f.event_type = 'VIEW_FINISHED' AND f.user_id = s.user_id AND f.session_id = s.session_id
            AND f.movie_id = s.movie_id AND f.timestamp_ms >= s.timestamp_ms) AS finish_ms
    FROM starts AS s
), likes AS (
    SELECT *, EXISTS (
        SELECT 1 FROM raw_events AS l
        WHERE l.event_type = 'LIKED' AND l.user_id = f.user_id AND l.movie_id = f.movie_id
            AND l.timestamp_ms >= finish_ms) AS is_liked
    FROM finishes AS f
)
SELECT event_day AS metric_date, device_type, count(*) AS started, count(finish_ms) AS finished,
    count(*) FILTER (is_liked) AS liked, finished / started AS finish_rate,
    coalesce(liked / nullif(finished, 0), 0) AS like_rate
FROM likes
GROUP BY event_day, device_type
