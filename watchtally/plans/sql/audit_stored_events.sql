WITH stored AS (
    SELECT *, CAST(stored_at AS DATE) AS stored_day,
        count(*) OVER (PARTITION BY CAST(stored_at AS DATE)) AS day_rows,
        event_type IN ('VIEW_STARTED', 'VIEW_PAUSED', 'VIEW_RESUMED', 'VIEW_FINISHED') AS is_view
    FROM raw_events
), breaches AS (
    SELECT stored_day, day_rows, user_id, unnest([
        CASE WHEN event_id = '' THEN 'no_event_id' END,
        CASE WHEN user_id = '' THEN 'no_user_id' END,
        CASE WHEN NOT is_view AND event_type NOT IN ('LIKED', 'SEARCHED') THEN 'bad_event_type' END,
        CASE WHEN device_type NOT IN ('MOBILE', 'DESKTOP', 'TV', 'TABLET') THEN 'bad_device_type' END,
        CASE WHEN timestamp_ms <= 0 THEN 'bad_time' END,
        CASE WHEN (is_view OR event_type = 'LIKED') AND movie_id = '' THEN 'no_movie_id' END,
        CASE WHEN is_view AND session_id = '' THEN 'no_session_id' END,
        CASE WHEN is_view AND progress_seconds < 0 THEN 'negative_progress' END]) AS rule_name
    FROM stored
)
SELECT stored_day, rule_name, count(*) AS bad_rows, count(DISTINCT user_id) AS users,
    count(*) / day_rows AS share
FROM breaches
WHERE rule_name IS NOT NULL
GROUP BY stored_day, rule_name, day_rows
