SELECT period_name, all_devices, CASE WHEN all_devices THEN '' ELSE device END AS device_type,
    count(*) AS records, count(DISTINCT user_id) AS users,
    count(*) FILTER (event_type = 'VIEW_STARTED') AS view_started,
    count(*) FILTER (event_type = 'VIEW_FINISHED') AS view_finished,
    coalesce(avg(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS avg_view_time,
    coalesce(view_finished / nullif(view_started, 0), 0) AS conversion
FROM (
    SELECT * RENAME (device_type AS device),
        unnest([strftime(event_day, '%Y-%m-%d'), strftime(event_day, '%Y-%m'), 'all']) AS period_name
    FROM {events}
), unnest([true, false]) AS scopes(all_devices)
GROUP BY 1, 2, 3
