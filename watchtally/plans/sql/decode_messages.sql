SELECT partition_id, message_offset,
    coalesce(j ->> 'event_id', '') AS event_id,
    coalesce(j ->> 'user_id', '') AS user_id,
    coalesce(j ->> 'movie_id', '') AS movie_id,
    coalesce(j ->> 'event_type', '') AS event_type,
    coalesce(CAST(j ->> 'timestamp_ms' AS BIGINT), 0) AS timestamp_ms,
    coalesce(j ->> 'device_type', '') AS device_type,
    coalesce(j ->> 'session_id', '') AS session_id,
    coalesce(CAST(j ->> 'progress_seconds' AS INT), 0) AS progress_seconds,
    CAST(epoch_ms(timestamp_ms) AS DATE) AS event_day
FROM {judged_messages}
WHERE cause IS NULL
