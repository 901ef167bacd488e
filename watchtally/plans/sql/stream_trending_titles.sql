SELECT window_start_ms,
    CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, movie_id) AS INT) AS place,
    movie_id, count(*) AS view_count
FROM (
    SELECT movie_id,
        timestamp_ms - (timestamp_ms % 3600000 + 3600000) % 3600000 - hours * 3600000 AS window_start_ms
    FROM raw_events, range(6) AS earlier(hours)
    WHERE event_type = 'VIEW_STARTED' AND movie_id <> ''
)
GROUP BY window_start_ms, movie_id
QUALIFY place <= 10
