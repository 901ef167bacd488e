SELECT user_id, movie_id, event_type, timestamp_ms, progress_seconds, device_type
FROM (
    SELECT *,
        list_position(['VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED'], event_type) AS stage
    FROM raw_events WHERE stage IS NOT NULL AND user_id <> '' AND movie_id <> ''
)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY timestamp_ms DESC, stage DESC, progress_seconds DESC, device_type DESC) = 1
    AND event_type <> 'VIEW_FINISHED'
