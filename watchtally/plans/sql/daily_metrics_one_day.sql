SELECT DATE '2025-03-12' AS metric_date,
    count(DISTINCT user_id) AS dau,
    coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time,
    count(*) FILTER (event_type = 'VIEW_STARTED') AS view_started,
    count(*) FILTER (event_type = 'VIEW_FINISHED') AS view_finished,
    coalesce(view_finished / nullif(view_started, 0), 0) AS conversion,
    count(user_id) AS processed_records
FROM {events}
WHERE event_day = DATE '2025-03-12'
