WITH bodies AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS j
    FROM event_requests
), fields AS (
    SELECT request_id, received_at, body,
        j IS NOT NULL
            AND list_bool_and([
                coalesce(json_type(j, f), 'NULL') IN ('NULL', 'VARCHAR')
                FOR f IN ['event_id', 'user_id', 'movie_id', 'event_type', 'timestamp',
                          'device_type', 'session_id']])
            AND (coalesce(json_type(j, 'progress_seconds'), 'NULL') = 'NULL'
                OR json_type(j, 'progress_seconds') IN ('BIGINT', 'UBIGINT')
                    AND try_cast(j ->> 'progress_seconds' AS BIGINT) IS NOT NULL) AS well_typed,
        nullif(j ->> 'event_id', '') AS given_id,
        coalesce(j ->> 'user_id', '') AS user_id,
        coalesce(j ->> 'movie_id', '') AS movie_id,
        coalesce(j ->> 'event_type', '') AS event_type,
        coalesce(j ->> 'device_type', '') AS device_type,
        coalesce(j ->> 'session_id', '') AS session_id,
        try_cast(j ->> 'progress_seconds' AS BIGINT) AS progress,
        nullif(j ->> 'timestamp', '0001-01-01T00:00:00Z') AS time_text,
        regexp_extract(
            time_text,
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:\.(\d+))?'
                || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))$',
            ['clock', 'fraction', 'sign', 'hours', 'minutes']) AS t,
        sha256(concat_ws('|', request_id, received_at, body)) AS digest
    FROM bodies
), timed AS (
    SELECT *,
        CASE WHEN time_text IS NULL THEN CAST(floor(epoch_us(received_at) / 1000) AS BIGINT)
        ELSE epoch_ms(try_cast(t.clock AS TIMESTAMP)) + CAST(rpad(t.fraction, 3, '0') AS BIGINT)
            - coalesce(try_cast(t.sign || t.hours AS BIGINT) * 3600000
                + try_cast(t.sign || t.minutes AS BIGINT) * 60000, 0) END AS timestamp_ms,
        event_type IN ('VIEW_STARTED', 'VIEW_FINISHED', 'VIEW_PAUSED', 'VIEW_RESUMED') AS is_view
    FROM fields
)
SELECT request_id, received_at, given_id, user_id, movie_id, event_type, timestamp_ms, device_type,
    session_id, time_text,
    CASE WHEN event_type = 'LIKED' THEN 0 ELSE coalesce(progress, 0) END AS progress_seconds,
    coalesce(given_id, concat(digest[1:8], '-', digest[9:12], '-4', digest[14:16], '-8',
        digest[18:20], '-', digest[21:32])) AS event_id,
    CASE WHEN NOT well_typed OR timestamp_ms IS NULL THEN 'invalid JSON'
        WHEN user_id = '' THEN 'user_id required'
        WHEN device_type NOT IN ('MOBILE', 'DESKTOP', 'TV', 'TABLET') THEN 'invalid device_type'
        WHEN is_view AND (movie_id = '' OR session_id = '' OR progress IS NULL)
            THEN 'movie_id, session_id, progress_seconds required for view events'
        WHEN is_view AND progress < 0 THEN 'progress_seconds must be non-negative'
        WHEN event_type = 'LIKED' AND movie_id = '' THEN 'movie_id required for LIKED event'
        WHEN NOT is_view AND event_type NOT IN ('LIKED', 'SEARCHED') THEN 'invalid event_type'
        WHEN timestamp_ms <= 0 THEN 'kafka produce failed' END AS reason
FROM timed
