WITH registered AS (
    SELECT ['event_id', 'user_id', 'movie_id', 'event_type', 'timestamp_ms', 'device_type',
            'session_id', 'progress_seconds'] AS names
), fields AS (
    SELECT message_time, j, names, unnest(list_distinct(json_keys(j) || names)) AS field_name
    FROM {message_objects}, registered
    WHERE j IS NOT NULL
)
SELECT field_name,
    CASE coalesce(json_type(j, '/' || replace(replace(field_name, '~', '~0'), '/', '~1')), '')
        WHEN '' THEN 'missing' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'number' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' ELSE 'object' END AS json_type,
    list_contains(names, field_name) AS registered,
    count(*) AS messages, min(message_time) AS first_seen, max(message_time) AS last_seen
FROM fields
GROUP BY ALL
