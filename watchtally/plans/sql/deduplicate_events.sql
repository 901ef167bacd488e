SELECT *, count(*) OVER same_id AS copies,
    count(DISTINCT (user_id, movie_id, event_type, timestamp_ms, device_type, session_id,
        progress_seconds)) OVER same_id > 1 AS conflicting
FROM raw_events
WHERE event_id <> ''
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY stored_at, timestamp_ms, user_id, movie_id,
    event_type, device_type, session_id, progress_seconds) = 1
UNION ALL
SELECT *, 1, false FROM raw_events WHERE event_id = ''
