SELECT user_id, session_id, movie_id, timestamp_ms, event_type, progress_seconds,
    list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS stage
FROM raw_events
WHERE stage IS NOT NULL AND user_id <> '' AND session_id <> '' AND movie_id <> ''
