SELECT CAST(row_number() OVER (ORDER BY timestamp_ms DESC, event_id, user_id, movie_id, event_type,
        device_type, progress_seconds) AS INT) AS place,
    event_id, user_id, movie_id, event_type, device_type, progress_seconds, timestamp_ms
FROM raw_events
QUALIFY place <= 10
