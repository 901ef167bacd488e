WITH marks AS {playback_events}
SELECT s.user_id, s.session_id, s.movie_id, s.timestamp_ms AS start_ms,
    min(f.timestamp_ms) AS finish_ms, min(f.timestamp_ms) - s.timestamp_ms AS elapsed_ms
FROM (SELECT * FROM marks WHERE event_type = 'VIEW_STARTED') AS s
LEFT JOIN (SELECT * FROM marks WHERE event_type = 'VIEW_FINISHED') AS f
    ON f.user_id = s.user_id AND f.session_id = s.session_id AND f.movie_id = s.movie_id
    AND f.timestamp_ms BETWEEN s.timestamp_ms AND s.timestamp_ms + 21600000
GROUP BY s.user_id, s.session_id, s.movie_id, s.timestamp_ms
