WITH gaps AS (
    SELECT *, timestamp_ms - lag(timestamp_ms) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS gap
    FROM raw_events WHERE user_id <> ''
), visits AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY user_id ORDER BY timestamp_ms) AS visit
    FROM gaps
)
SELECT user_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS event_count,
    count(*) FILTER (event_type = 'VIEW_STARTED') AS starts,
    count(*) FILTER (event_type = 'SEARCHED') AS searches
FROM visits
GROUP BY user_id, visit
