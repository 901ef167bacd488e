SELECT 'day' AS listing,
    CAST(row_number() OVER (ORDER BY computed_at DESC, metric_date DESC, dau DESC) AS INT) AS place,
    metric_date, '' AS item, dau AS figure, computed_at
FROM stored_day_metrics QUALIFY place <= 5
UNION ALL
SELECT 'top',
    CAST(row_number() OVER (
        ORDER BY computed_at DESC, view_count DESC, metric_date DESC, movie_id) AS INT) AS place,
    metric_date, movie_id, view_count, computed_at
FROM stored_top_movies QUALIFY place <= 10
UNION ALL
SELECT 'retention',
    CAST(row_number() OVER (
        ORDER BY cohort_date DESC, days_since, computed_at DESC, returning_users DESC) AS INT) AS place,
    cohort_date, CAST(days_since AS VARCHAR), returning_users, computed_at
FROM stored_retention QUALIFY place <= 20
