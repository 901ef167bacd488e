-- Ratios are rounded in integers, so that halves go away from zero without any float error.
WITH days AS (
    SELECT event_day AS metric_date, count(DISTINCT user_id) AS users, count(*) AS records,
        count(*) FILTER (event_type = 'VIEW_STARTED') AS started,
        count(*) FILTER (event_type = 'VIEW_FINISHED') AS finished,
        coalesce(sum(progress_seconds) FILTER (event_type = 'VIEW_FINISHED'), 0) AS watched
    FROM {events} GROUP BY ALL
), cohorts AS (
    SELECT * FROM {retention_cohorts} WHERE days_since IN (1, 7)
), fractions(metric_date, metric_name, above, below) AS (
    SELECT metric_date, 'DAU', CAST(users AS HUGEINT), 1 FROM days
    UNION ALL SELECT metric_date, 'processed_records', records, 1 FROM days
    UNION ALL SELECT metric_date, 'view_started', started, 1 FROM days
    UNION ALL SELECT metric_date, 'view_finished', finished, 1 FROM days
    UNION ALL SELECT metric_date, 'conversion', finished, started FROM days
    UNION ALL SELECT metric_date, 'avg_view_time', watched, finished FROM days
    UNION ALL SELECT metric_date, 'top_movie_views:' || movie_id, view_count, 1 FROM {top_movies_daily}
    UNION ALL SELECT cohort_date, 'retention_D' || days_since, returning_users, cohort_size FROM cohorts
    UNION ALL SELECT cohort_date, 'retention_D' || days_since || '_users', returning_users, 1 FROM cohorts
)
SELECT metric_date, metric_name,
    CAST(CAST(CASE WHEN below = 0 THEN 0
        ELSE sign(above) * ((2000000 * abs(above) + below) // (2 * below)) END AS DECIMAL(24, 0))
        * 0.000001 AS DECIMAL(18, 6)) AS metric_value
FROM fractions
