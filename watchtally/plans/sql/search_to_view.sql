WITH searches AS (
    SELECT event_day, (
        SELECT min(v.timestamp_ms) FROM raw_events AS v
        WHERE v.event_type = 'VIEW_STARTED' AND v.movie_id <> '' AND v.user_id = s.user_id
            AND v.timestamp_ms BETWEEN s.timestamp_ms AND s.timestamp_ms + 1800000
    ) - timestamp_ms AS wait_ms
    FROM {distinct_events} AS s
    WHERE event_type = 'SEARCHED' AND user_id <> ''
)
SELECT event_day AS metric_date, count(*) AS searches, count(wait_ms) AS converted,
    count(wait_ms) / count(*) AS conversion, avg(wait_ms) / 1000 AS avg_wait_seconds
FROM searches
GROUP BY event_day
