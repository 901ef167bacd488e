SELECT *,
    [f FOR f IN ['event_id', 'user_id', 'movie_id', 'event_type', 'timestamp_ms', 'device_type',
                 'session_id', 'progress_seconds']
        IF json_type(j, f) <> 'NULL' AND NOT coalesce(CASE f
            WHEN 'timestamp_ms' THEN json_type(j, f) IN ('BIGINT', 'UBIGINT')
                AND try_cast(j ->> f AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
            WHEN 'progress_seconds' THEN json_type(j, f) IN ('BIGINT', 'UBIGINT')
                AND try_cast(j ->> f AS INTEGER) IS NOT NULL
            ELSE json_type(j, f) = 'VARCHAR' END, false)][1] AS bad_field,
    CASE WHEN coalesce(message_value, '') = '' THEN 'empty'
        WHEN j IS NULL THEN 'not_object'
        WHEN bad_field IS NOT NULL THEN 'bad_field' END AS cause
FROM {message_objects}
