SELECT user_id, session_id, count(*) AS event_count, min(timestamp_ms) AS start_ms,
    max(timestamp_ms) AS end_ms, count(DISTINCT nullif(movie_id, '')) AS titles,
    count(DISTINCT device_type) AS devices, count(*) FILTER (event_type = 'VIEW_PAUSED') AS pauses,
    max(progress_seconds) AS max_progress, bool_or(event_type = 'VIEW_FINISHED') AS finished,
    bool_or(event_type = 'LIKED') AS liked,
    string_agg(event_type, '>' ORDER BY timestamp_ms, event_id, event_type) AS event_path
FROM {distinct_events}
WHERE user_id <> '' AND session_id <> ''
GROUP BY user_id, session_id
