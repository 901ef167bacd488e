SELECT 'day' AS family, metric_date,
    unnest(['dau', 'view_started', 'view_finished', 'avg_view_time', 'conversion']) AS item,
    unnest([dau, view_started, view_finished, avg_view_time, conversion]) AS figure
FROM {day_metrics}
UNION ALL SELECT 'top', metric_date, movie_id, view_count FROM {top_movies_daily}
UNION ALL SELECT 'retention', cohort_date, 'D' || days_since, returning_users FROM {retention_cohorts}
