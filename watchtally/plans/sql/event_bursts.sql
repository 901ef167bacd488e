SELECT user_id, max(load) AS peak_events,
    first(timestamp_ms ORDER BY load DESC, timestamp_ms) AS peak_start_ms, count(*) AS total_events
FROM (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY timestamp_ms
        RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS load
    FROM {distinct_events} WHERE user_id <> ''
)
GROUP BY user_id
HAVING peak_events >= 20
