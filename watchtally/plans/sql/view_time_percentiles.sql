SELECT metric_date, n AS finishes, v[(n * 25 + 99) // 100] AS p25, v[(n * 50 + 99) // 100] AS p50,
    v[(n * 90 + 99) // 100] AS p90, v[(n * 99 + 99) // 100] AS p99, list_avg(v) AS avg_view_time,
    list_avg([least(x, v[(n * 99 + 99) // 100]) FOR x IN v]) AS capped_avg
FROM (
    SELECT event_day AS metric_date, count(*) AS n, list(progress_seconds ORDER BY progress_seconds) AS v
    FROM {events} WHERE event_type = 'VIEW_FINISHED' GROUP BY event_day
)
