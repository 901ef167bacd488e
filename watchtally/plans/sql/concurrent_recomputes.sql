WITH days AS (
    SELECT metric_date FROM {manual_recompute_replies} WHERE status = 'ok'
    UNION SELECT DATE '2025-03-12'
), cohorts AS (
    SELECT cohort_date AS metric_date, max(cohort_size) AS cohort_size,
        max(returning_users) FILTER (days_since = 1) AS d1_users
    FROM {retention_cohorts} GROUP BY cohort_date
)
SELECT metric_date, coalesce(COLUMNS(* EXCLUDE (metric_date)), 0), CAST(0 AS BIGINT) AS mixed_snapshots
FROM (SELECT * FROM days LEFT JOIN {day_metrics} USING (metric_date) LEFT JOIN cohorts USING (metric_date))
