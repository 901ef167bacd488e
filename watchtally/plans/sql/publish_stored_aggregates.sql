-- Unlike a read-back, which picks one whole row, each metric takes its own greatest value.
WITH days AS (
    SELECT metric_date, max(COLUMNS(* EXCLUDE (metric_date)))
    FROM (
        SELECT * FROM stored_day_metrics
        QUALIFY computed_at = max(computed_at) OVER (PARTITION BY metric_date)
    )
    GROUP BY metric_date
), cohorts AS (
    SELECT cohort_date, days_since, max(returning_users) AS returning_users, max(retention) AS retention
    FROM (
        SELECT * FROM stored_retention
        QUALIFY computed_at = max(computed_at) OVER (PARTITION BY cohort_date)
    )
    WHERE days_since IN (1, 7)
    GROUP BY cohort_date, days_since
), figures(metric_date, metric_name, figure) AS (
    SELECT metric_date, 'DAU', CAST(dau AS DOUBLE) FROM days
    UNION ALL SELECT metric_date, 'avg_view_time', avg_view_time FROM days
    UNION ALL SELECT metric_date, 'view_started', view_started FROM days
    UNION ALL SELECT metric_date, 'view_finished', view_finished FROM days
    UNION ALL SELECT metric_date, 'conversion', conversion FROM days
    UNION ALL SELECT metric_date, 'processed_records',
        (SELECT count(*) FROM {events} WHERE event_day = metric_date) FROM days
    UNION ALL SELECT metric_date, 'top_movie_views:' || movie_id, view_count FROM {readback_top}
    UNION ALL SELECT cohort_date, 'retention_D' || days_since, retention FROM cohorts
    UNION ALL SELECT cohort_date, 'retention_D' || days_since || '_users', returning_users FROM cohorts
), fresh AS (
    SELECT metric_date, metric_name, try_cast(CAST(figure AS VARCHAR) AS DECIMAL(18, 6)) AS metric_value
    FROM figures SEMI JOIN days USING (metric_date)
    QUALIFY bool_and(length(metric_name) <= 128 AND metric_value IS NOT NULL) OVER (PARTITION BY metric_date)
)
SELECT * FROM {upserted_metrics}
