SELECT metric_date, dau, avg_view_time, view_started, view_finished, conversion
FROM stored_day_metrics
QUALIFY 1 = row_number() OVER (
    PARTITION BY metric_date
    ORDER BY computed_at DESC, dau DESC, avg_view_time DESC, view_started DESC, view_finished DESC,
        conversion DESC)
